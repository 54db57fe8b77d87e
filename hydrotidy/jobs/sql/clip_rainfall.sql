WITH r AS (SELECT file_name, line_no, (CASE WHEN regexp_full_match(regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS raw_value FROM feed_rows WHERE lower(file_name) LIKE '%rainfall%')
SELECT file_name, line_no, raw_value, CASE WHEN raw_value < 0 THEN 0.0 WHEN raw_value > 400 THEN 400.0 ELSE raw_value END AS clipped FROM r
