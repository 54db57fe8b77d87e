SELECT file_name, line_no, regexp_replace(state, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS state_clean, upper(regexp_replace(district, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS district_clean FROM feed_rows
