SELECT DISTINCT lower(regexp_extract(file_name, '(?i)^(dwa_ph[12]_[a-z0-9_]+?)(_shp|_geojson)?\.(zip|kmz)$', 1)) AS group_key,
  CASE WHEN lower(regexp_extract(file_name, '(?i)^(dwa_ph[12]_[a-z0-9_]+?)(_shp|_geojson)?\.(zip|kmz)$', 1)) LIKE '%ph1%' THEN 'Phase 1' ELSE 'Phase 2' END AS phase
FROM feed_files
WHERE regexp_extract(file_name, '(?i)^(dwa_ph[12]_[a-z0-9_]+?)(_shp|_geojson)?\.(zip|kmz)$', 1) <> ''
