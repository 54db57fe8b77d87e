WITH e AS (SELECT archive_name, record_no, unnest(attrs) AS a, unnest(range(1, len(attrs) + 1)) AS p FROM gis_features),
merged AS (
  SELECT archive_name, record_no, key, value, row_number() OVER (PARTITION BY archive_name, record_no ORDER BY first_p) AS position
  FROM (SELECT archive_name, record_no, a.key AS key, arg_max_null(a.value, p) AS value, min(p) AS first_p FROM e GROUP BY archive_name, record_no, a.key)
),
columns AS (
  SELECT archive_name, key, CAST(row_number() OVER (PARTITION BY archive_name ORDER BY first_seen) AS INTEGER) AS column_position
  FROM (SELECT archive_name, key, min({'r': record_no, 'p': position}) AS first_seen FROM merged GROUP BY archive_name, key)
),
records AS (SELECT DISTINCT archive_name, record_no FROM gis_features)
SELECT r.archive_name, r.record_no, c.column_position, c.key AS column_name, m.value
FROM records r
JOIN columns c ON c.archive_name = r.archive_name
LEFT JOIN merged m ON m.archive_name = r.archive_name AND m.record_no = r.record_no AND m.key IS NOT DISTINCT FROM c.key
