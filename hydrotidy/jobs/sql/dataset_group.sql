SELECT file_name,
  lower(coalesce(nullif(regexp_extract(file_name, '(?i)^(dwa_ph[12]_[a-z0-9_]+?)(_shp|_geojson)?\.(zip|kmz)$', 1), ''), regexp_extract(file_name, '(?i)^(wb_[a-z0-9_]+?)(_shp)?\.(zip|kmz|kml)$', 1))) AS group_key,
  CASE WHEN regexp_extract(file_name, '(?i)^(dwa_ph[12]_[a-z0-9_]+?)(_shp|_geojson)?\.(zip|kmz)$', 1) <> '' THEN 'atlas' ELSE 'wetland' END AS family
FROM feed_files
WHERE regexp_extract(file_name, '(?i)^(dwa_ph[12]_[a-z0-9_]+?)(_shp|_geojson)?\.(zip|kmz)$', 1) <> ''
   OR regexp_extract(file_name, '(?i)^(wb_[a-z0-9_]+?)(_shp)?\.(zip|kmz|kml)$', 1) <> ''
