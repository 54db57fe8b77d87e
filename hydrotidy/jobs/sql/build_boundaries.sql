WITH src AS (SELECT * FROM gis_features WHERE archive_name IN ('basin_cwc_shp.zip', 'district_nwic_geojson.zip', 'state_nwic_shp.zip', 'subdistrict_nwic_shp.zip', 'inter_basin_transfer_link_shp.zip')),
e AS (SELECT archive_name, record_no, unnest(attrs) AS a, unnest(range(1, len(attrs) + 1)) AS p FROM (SELECT DISTINCT * FROM src)),
merged AS (
  SELECT archive_name, record_no, key, value, row_number() OVER (PARTITION BY archive_name, record_no ORDER BY first_p) AS position
  FROM (SELECT archive_name, record_no, a.key AS key, arg_max_null(a.value, p) AS value, min(p) AS first_p FROM e GROUP BY archive_name, record_no, a.key)
),
columns AS (
  SELECT archive_name, key, key AS column_name, row_number() OVER (PARTITION BY archive_name ORDER BY first_seen) AS column_position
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
SELECT regexp_replace(c.archive_name, '(_shp|_geojson)\.zip$', '') AS dataset, c.record_no, c.column_name, c.value
FROM cells c JOIN kept k ON k.archive_name = c.archive_name AND k.record_no = c.record_no
