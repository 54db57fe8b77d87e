WITH src AS (SELECT * FROM gis_features WHERE archive_name IN (SELECT archive_name FROM (WITH groups AS (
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
WHERE rn = 1) WHERE family = 'dam')),
e AS (SELECT archive_name, record_no, unnest(attrs) AS a, unnest(range(1, len(attrs) + 1)) AS p FROM (SELECT DISTINCT * FROM src)),
merged AS (
  SELECT archive_name, record_no, key, value, row_number() OVER (PARTITION BY archive_name, record_no ORDER BY first_p) AS position
  FROM (SELECT archive_name, record_no, a.key AS key, arg_max_null(a.value, p) AS value, min(p) AS first_p FROM e GROUP BY archive_name, record_no, a.key)
),
columns AS (
  SELECT archive_name, key, CASE key WHEN 'PIC' THEN 'Dam_PIC_ID' WHEN 'dm_name' THEN 'Dam_Name' WHEN 'state' THEN 'State_Name' WHEN 'district' THEN 'District' WHEN 'river' THEN 'River' WHEN 'basin' THEN 'River_Basin' WHEN 'ht_found' THEN 'Dam_Height_m' WHEN 'cmp_year' THEN 'Completion_Year' WHEN 'frl' THEN 'Full_Reservoir_Level_m' WHEN 'gs_st_cap' THEN 'Gross_Storage_Capacity_mcm' WHEN 'purpose' THEN 'Primary_Purpose' WHEN 'latitude' THEN 'Latitude' WHEN 'longitude' THEN 'Longitude' ELSE key END AS column_name, row_number() OVER (PARTITION BY archive_name ORDER BY first_seen) AS column_position
  FROM (SELECT archive_name, key, min({'r': record_no, 'p': position}) AS first_seen FROM merged GROUP BY archive_name, key)
),
survivors AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY archive_name, column_name ORDER BY column_position) AS k FROM columns) WHERE k = 1),
records AS (SELECT DISTINCT archive_name, record_no FROM src),
cells AS (
  SELECT r.archive_name, r.record_no, c.column_position, c.column_name, regexp_replace(regexp_replace(m.value, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS value
  FROM records r JOIN survivors c ON c.archive_name = r.archive_name
  LEFT JOIN merged m ON m.archive_name = r.archive_name AND m.record_no = r.record_no AND m.key IS NOT DISTINCT FROM c.key
),
rows AS (SELECT archive_name, record_no, list(value ORDER BY column_position) AS vals FROM cells GROUP BY archive_name, record_no),
kept AS (SELECT archive_name, min(record_no) AS record_no FROM rows GROUP BY archive_name, vals)
SELECT  c.record_no, c.column_name, c.value
FROM cells c JOIN kept k ON k.archive_name = c.archive_name AND k.record_no = c.record_no
