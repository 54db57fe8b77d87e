SELECT file_name, line_no, strftime((CASE WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d') END), '%Y-%m-%d %H:%M:%S') AS time_text FROM feed_rows
