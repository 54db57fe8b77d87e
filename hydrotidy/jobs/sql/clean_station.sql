SELECT file_name, line_no, regexp_replace(regexp_replace(station, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[.]+$', '') AS station_clean FROM feed_rows
