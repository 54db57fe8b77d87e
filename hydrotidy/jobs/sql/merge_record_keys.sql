WITH e AS (SELECT archive_name, record_no, unnest(attrs) AS a, unnest(range(1, len(attrs) + 1)) AS p FROM gis_features),
k AS (SELECT archive_name, record_no, a.key AS key, arg_max(a.value, p) AS value, min(p) AS first_p FROM e GROUP BY archive_name, record_no, a.key)
SELECT archive_name, record_no, key, value, CAST(row_number() OVER (PARTITION BY archive_name, record_no ORDER BY first_p) AS INTEGER) AS position FROM k
