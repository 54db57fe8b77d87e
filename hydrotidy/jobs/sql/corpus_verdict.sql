WITH rain AS (SELECT r.*, (CASE WHEN regexp_full_match(regexp_replace(r.reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r.reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS v FROM feed_rows r WHERE r.file_name IN (SELECT file_name FROM feed_files WHERE (header IS NOT NULL AND lower(file_name) LIKE '%rainfall%' AND position('(1)' IN file_name) = 0 AND NOT starts_with(file_name, '.')))),
t AS (SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(v) AS BIGINT) AS valid_readings,
  CAST(count(*) FILTER (WHERE v >= 50) AS BIGINT) AS events_50, CAST(count(*) FILTER (WHERE v >= 100) AS BIGINT) AS events_100 FROM rain),
s AS (SELECT CAST(count(*) AS BIGINT) AS stations FROM (SELECT DISTINCT station FROM rain))
SELECT total_rows, valid_readings, stations, events_50, events_100, total_rows > 500000 AND events_50 > 100 AS passes FROM t, s
