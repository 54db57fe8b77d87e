WITH present AS (SELECT e.file_name, e.state_code FROM expected_feeds e WHERE e.file_name IN (SELECT file_name FROM feed_files)),
cnt AS (SELECT file_name, count(*) AS n, count(*) FILTER (WHERE NOT (reading IS NULL OR regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') = '' OR reading IN ('NA', 'N/A', 'null', 'NaN'))) AS valid FROM feed_rows WHERE file_name IN (SELECT file_name FROM present) GROUP BY file_name),
matrix AS (
  SELECT s.state_name, s.state_code, s.kind, p.file_name, CAST(coalesce(c.n, 0) AS BIGINT) AS rows, CAST(coalesce(c.valid, 0) AS BIGINT) AS valid,
    CASE WHEN coalesce(c.n, 0) = 0 OR coalesce(c.valid, 0) = 0 THEN '[EMPTY / NO DATA]' ELSE '[AVAILABLE]' END AS status
  FROM state_list s JOIN present p USING (state_code) LEFT JOIN cnt c USING (file_name)
  UNION ALL
  SELECT s.state_name, s.state_code, s.kind, '[NO FILE]', CAST(0 AS BIGINT), CAST(0 AS BIGINT), '[NO DATASET FILE]'
  FROM state_list s WHERE s.state_code NOT IN (SELECT state_code FROM present)
) SELECT * FROM matrix
