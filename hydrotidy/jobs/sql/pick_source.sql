WITH groups AS (
  SELECT file_name,
    lower(coalesce(nullif(regexp_extract(file_name, '(?i)^(dwa_ph[12]_[a-z0-9_]+?)(_shp|_geojson)?\.(zip|kmz)$', 1), ''), regexp_extract(file_name, '(?i)^(wb_[a-z0-9_]+?)(_shp)?\.(zip|kmz|kml)$', 1))) AS group_key,
    CASE WHEN regexp_extract(file_name, '(?i)^(dwa_ph[12]_[a-z0-9_]+?)(_shp|_geojson)?\.(zip|kmz)$', 1) <> '' THEN 'atlas' ELSE 'wetland' END AS family
  FROM feed_files
  WHERE regexp_extract(file_name, '(?i)^(dwa_ph[12]_[a-z0-9_]+?)(_shp|_geojson)?\.(zip|kmz)$', 1) <> ''
     OR regexp_extract(file_name, '(?i)^(wb_[a-z0-9_]+?)(_shp)?\.(zip|kmz|kml)$', 1) <> ''
  UNION ALL
  SELECT file_name, 'dam', 'dam' FROM feed_files WHERE file_name IN ('dam.zip', 'dam.kml')
), ranked AS (
  SELECT group_key, family, file_name AS archive_name,
    CASE
      WHEN family = 'atlas' THEN CASE WHEN suffix(lower(file_name), '_shp.zip') THEN 1 WHEN suffix(lower(file_name), '.kmz') THEN 2 END
      WHEN family = 'wetland' THEN CASE WHEN suffix(lower(file_name), '_shp.zip') THEN 1 WHEN suffix(lower(file_name), '.kmz') THEN 2 WHEN suffix(lower(file_name), '.kml') THEN 3 END
      ELSE CASE WHEN suffix(lower(file_name), '.zip') THEN 1 WHEN suffix(lower(file_name), '.kml') THEN 2 END
    END AS priority
  FROM groups
)
SELECT group_key, family, archive_name
FROM (SELECT *, row_number() OVER (PARTITION BY group_key ORDER BY priority, archive_name) AS rn FROM ranked WHERE priority IS NOT NULL)
WHERE rn = 1
