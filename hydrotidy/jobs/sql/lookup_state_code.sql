WITH rain AS (SELECT r.*, (CASE WHEN regexp_full_match(regexp_replace(r.reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r.reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS v FROM feed_rows r WHERE r.file_name IN (SELECT file_name FROM feed_files WHERE (header IS NOT NULL AND lower(file_name) LIKE '%rainfall%' AND position('(1)' IN file_name) = 0 AND NOT starts_with(file_name, '.')))),
st AS (SELECT file_name, arg_min(state, line_no) FILTER (WHERE state IS NOT NULL) AS s FROM rain GROUP BY file_name),
lk AS (SELECT f.file_name, coalesce(st.s, 'Unknown') AS state FROM feed_files f LEFT JOIN st USING (file_name) WHERE (f.header IS NOT NULL AND lower(f.file_name) LIKE '%rainfall%' AND position('(1)' IN f.file_name) = 0 AND NOT starts_with(f.file_name, '.')))
SELECT lk.file_name, lk.state, coalesce(sl.state_code, 'N/A') AS state_code FROM lk LEFT JOIN state_list sl ON sl.state_name = lk.state
