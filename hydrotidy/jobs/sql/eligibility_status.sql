WITH rain AS (SELECT r.*, (CASE WHEN regexp_full_match(regexp_replace(r.reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r.reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS v FROM feed_rows r WHERE r.file_name IN (SELECT file_name FROM feed_files WHERE (header IS NOT NULL AND lower(file_name) LIKE '%rainfall%' AND position('(1)' IN file_name) = 0 AND NOT starts_with(file_name, '.')))),
s AS (SELECT file_name, count(*) AS n, count(v) AS valid, bool_and(coalesce((CASE WHEN regexp_full_match(regexp_replace(latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) > 0 AND (CASE WHEN regexp_full_match(regexp_replace(longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) > 0, false)) AS ok FROM rain GROUP BY file_name),
j AS (SELECT f.file_name, CAST(coalesce(s.n, 0) AS BIGINT) AS rows, CAST(coalesce(s.valid, 0) AS BIGINT) AS valid, coalesce(s.ok, true) AS coords_ok
      FROM feed_files f LEFT JOIN s USING (file_name) WHERE (f.header IS NOT NULL AND lower(f.file_name) LIKE '%rainfall%' AND position('(1)' IN f.file_name) = 0 AND NOT starts_with(f.file_name, '.')))
SELECT file_name, rows, valid, coords_ok,
  CASE WHEN rows >= 1000 AND valid > 500 AND coords_ok THEN '[ELIGIBLE]' WHEN rows > 0 THEN '[LOW SAMPLES - Needs Imputation]' ELSE '[NOT ELIGIBLE]' END AS status
FROM j
