WITH files AS (
  SELECT file_name FROM feed_files
  WHERE header IS NOT NULL AND NOT starts_with(file_name, '.') AND position('(1)' IN file_name) = 0 AND (lower(file_name) LIKE '%rainfall%' OR starts_with(lower(file_name), 'rwl_') OR starts_with(lower(file_name), 'river_discharge_') OR starts_with(lower(file_name), 'reservoir_storage_') OR starts_with(lower(file_name), 'gwl_') OR starts_with(lower(file_name), 'humidity_') OR starts_with(lower(file_name), 'temperature_') OR starts_with(lower(file_name), 'suspended_sediments_'))
),
sanitized AS (SELECT file_name, line_no, regexp_replace(regexp_replace(sl_no, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS sl_no, regexp_replace(regexp_replace(station, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS station, regexp_replace(regexp_replace(agency, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS agency, regexp_replace(regexp_replace(state_lgd_code, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS state_lgd_code, regexp_replace(regexp_replace(state, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS state, regexp_replace(regexp_replace(district_lgd_code, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS district_lgd_code, regexp_replace(regexp_replace(district, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS district, regexp_replace(regexp_replace(tehsil, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS tehsil, regexp_replace(regexp_replace(block, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS block, regexp_replace(regexp_replace(village, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS village, regexp_replace(regexp_replace(river, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS river, regexp_replace(regexp_replace(basin, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS basin, regexp_replace(regexp_replace(latitude, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS latitude, regexp_replace(regexp_replace(longitude, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS longitude, regexp_replace(regexp_replace(discharge_flag, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS discharge_flag, regexp_replace(regexp_replace(acq_time, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS acq_time, regexp_replace(regexp_replace(reading, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS reading FROM feed_rows WHERE file_name IN (SELECT file_name FROM files)),
tidy AS (SELECT file_name, line_no, sl_no, station, agency, state_lgd_code, state, district_lgd_code, district, tehsil, block, village, river, basin, latitude, longitude, discharge_flag, coalesce(strftime((CASE WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d') END), '%Y-%m-%d %H:%M:%S'), acq_time) AS acq_time, reading FROM sanitized),
kept AS (SELECT file_name, min(line_no) AS line_no FROM tidy GROUP BY file_name, sl_no, station, agency, state_lgd_code, state, district_lgd_code, district, tehsil, block, village, river, basin, latitude, longitude, discharge_flag, acq_time, reading)
SELECT t.file_name, t.line_no, t.station, t.acq_time, t.reading
FROM tidy t JOIN kept k ON k.file_name = t.file_name AND k.line_no = t.line_no
