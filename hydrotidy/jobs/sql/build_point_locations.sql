WITH zipped AS (SELECT DISTINCT archive_name FROM gis_features WHERE suffix(lower(archive_name), '.zip')),
e AS (SELECT archive_name, record_no, unnest(attrs) AS a, unnest(range(1, len(attrs) + 1)) AS p FROM (SELECT DISTINCT * FROM gis_features WHERE archive_name IN (SELECT archive_name FROM zipped))),
merged AS (
  SELECT archive_name, record_no, key, value, row_number() OVER (PARTITION BY archive_name, record_no ORDER BY first_p) AS position
  FROM (SELECT archive_name, record_no, a.key AS key, arg_max_null(a.value, p) AS value, min(p) AS first_p FROM e GROUP BY archive_name, record_no, a.key)
),
columns AS (
  SELECT archive_name, key, row_number() OVER (PARTITION BY archive_name ORDER BY first_seen) AS column_position
  FROM (SELECT archive_name, key, min({'r': record_no, 'p': position}) AS first_seen FROM merged GROUP BY archive_name, key)
),
recs AS (SELECT archive_name, record_no, x, y FROM gis_features WHERE suffix(lower(archive_name), '.zip') AND x IS NOT NULL AND y IS NOT NULL)
SELECT r.archive_name, r.record_no, CASE WHEN lower(c.key) IN ('latitude', 'longitude') THEN c.key || '_attr' ELSE c.key END AS column_name, m.value
FROM recs r JOIN columns c ON c.archive_name = r.archive_name
LEFT JOIN merged m ON m.archive_name = r.archive_name AND m.record_no = r.record_no AND m.key IS NOT DISTINCT FROM c.key
UNION ALL SELECT archive_name, record_no, 'Longitude', CAST(x AS VARCHAR) FROM recs
UNION ALL SELECT archive_name, record_no, 'Latitude', CAST(y AS VARCHAR) FROM recs
