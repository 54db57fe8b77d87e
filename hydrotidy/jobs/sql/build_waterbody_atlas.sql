WITH chosen AS (SELECT group_key, archive_name FROM (WITH groups AS (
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
WHERE rn = 1) WHERE family = 'atlas'),
src AS (SELECT DISTINCT g.*, c.group_key FROM gis_features g JOIN chosen c ON c.archive_name = g.archive_name),
e AS (SELECT group_key, record_no, unnest(attrs) AS a, unnest(range(1, len(attrs) + 1)) AS p FROM src),
merged AS (
  SELECT group_key, record_no, key, value, row_number() OVER (PARTITION BY group_key, record_no ORDER BY first_p) AS position
  FROM (SELECT group_key, record_no, a.key AS key, arg_max_null(a.value, p) AS value, min(p) AS first_p FROM e GROUP BY group_key, record_no, a.key)
),
columns AS (
  SELECT group_key, key, CASE lower(regexp_replace(key, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) WHEN 'uuid' THEN 'UUID' WHEN 'state' THEN 'State_Code' WHEN 'stcode' THEN 'State_Census_Code' WHEN 'state_name' THEN 'State_Name' WHEN 'district' THEN 'District' WHEN 'subdistric' THEN 'Subdistrict' WHEN 'subdistrict' THEN 'Subdistrict' WHEN 'village' THEN 'Village' WHEN 'latitude' THEN 'Latitude' WHEN 'longitude' THEN 'Longitude' WHEN 'basin_name' THEN 'River_Basin' WHEN 'basin' THEN 'Basin_Code' WHEN 'river' THEN 'River' WHEN 'wb_type' THEN 'Waterbody_Type' WHEN 'waterbody_type' THEN 'Waterbody_Category_Code' WHEN 'gis_area' THEN 'GIS_Area_ha' WHEN 'apr_22' THEN 'Water_Presence_Apr22' WHEN 'nov_22' THEN 'Water_Presence_Nov22' WHEN 'apr_23' THEN 'Water_Presence_Apr23' WHEN 'nov_23' THEN 'Water_Presence_Nov23' WHEN 'shape_leng' THEN 'Perimeter_Length_m' WHEN 'shape_length' THEN 'Perimeter_Length_m' WHEN 'shape_area' THEN 'Shape_Area_sqm' WHEN 'ds_name' THEN 'Dataset_Name' WHEN 'src_agency' THEN 'Source_Agency' ELSE key END AS column_name, row_number() OVER (PARTITION BY group_key ORDER BY first_seen) AS column_position
  FROM (SELECT group_key, key, min({'r': record_no, 'p': position}) AS first_seen FROM merged GROUP BY group_key, key)
),
survivors AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_key, column_name ORDER BY column_position) AS k FROM columns) WHERE k = 1),
records AS (SELECT DISTINCT group_key, record_no FROM src),
text_cells AS (
  SELECT r.group_key, r.record_no, c.column_position, c.column_name, regexp_replace(regexp_replace(m.value, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS text
  FROM records r JOIN survivors c ON c.group_key = r.group_key
  LEFT JOIN merged m ON m.group_key = r.group_key AND m.record_no = r.record_no AND m.key IS NOT DISTINCT FROM c.key
),
with_phase AS (
  SELECT group_key, record_no, column_position, column_name, text FROM text_cells
  UNION ALL SELECT group_key, record_no, 0, 'Phase', CASE WHEN group_key LIKE '%ph1%' THEN 'Phase 1' ELSE 'Phase 2' END FROM records
),
cells AS (
  SELECT group_key, record_no, column_position, column_name,
    CASE WHEN column_name IN ('Latitude', 'Longitude', 'GIS_Area_ha', 'Shape_Area_sqm', 'Perimeter_Length_m') THEN NULL WHEN column_name = 'State_Name' THEN CASE WHEN text IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(text) + 1), lambda i: CASE WHEN regexp_full_match(substring(text, i, 1), '\p{L}') AND (i = 1 OR NOT regexp_full_match(substring(text, i - 1, 1), '\p{L}')) THEN upper(substring(text, i, 1)) ELSE lower(substring(text, i, 1)) END), '') END ELSE text END AS value,
    CASE WHEN column_name IN ('Latitude', 'Longitude', 'GIS_Area_ha', 'Shape_Area_sqm', 'Perimeter_Length_m') THEN (CASE WHEN regexp_full_match(regexp_replace(text, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(text, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) END AS number
  FROM with_phase
),
ordered AS (
  SELECT group_key, column_name, CAST(row_number() OVER (PARTITION BY group_key ORDER BY CASE column_name WHEN 'Phase' THEN 1 WHEN 'State_Name' THEN 2 WHEN 'State_Code' THEN 3 WHEN 'District' THEN 4 WHEN 'Subdistrict' THEN 5 WHEN 'Village' THEN 6 WHEN 'UUID' THEN 7 WHEN 'Latitude' THEN 8 WHEN 'Longitude' THEN 9 WHEN 'River_Basin' THEN 10 WHEN 'Sub_Basin' THEN 11 WHEN 'River' THEN 12 WHEN 'Waterbody_Type' THEN 13 WHEN 'GIS_Area_ha' THEN 14 WHEN 'Shape_Area_sqm' THEN 15 WHEN 'Perimeter_Length_m' THEN 16 WHEN 'Water_Presence_Apr22' THEN 17 WHEN 'Water_Presence_Nov22' THEN 18 WHEN 'Water_Presence_Apr23' THEN 19 WHEN 'Water_Presence_Nov23' THEN 20 WHEN 'Nearest_Settlement' THEN 21 WHEN 'Source_Agency' THEN 22 END NULLS LAST, column_position) AS INTEGER) AS position
  FROM (SELECT DISTINCT group_key, column_name, column_position FROM cells)
),
rows AS (SELECT group_key, record_no, list({'v': value, 'n': number} ORDER BY column_position) AS vals FROM cells GROUP BY group_key, record_no),
kept AS (SELECT group_key, min(record_no) AS record_no FROM rows GROUP BY group_key, vals)
SELECT c.group_key, c.record_no, o.position, c.column_name, c.value, c.number
FROM cells c JOIN kept k ON k.group_key = c.group_key AND k.record_no = c.record_no
JOIN ordered o ON o.group_key = c.group_key AND o.column_name = c.column_name
