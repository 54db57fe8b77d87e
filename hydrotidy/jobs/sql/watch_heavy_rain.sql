WITH lines AS (
  SELECT regexp_replace(regexp_replace(station, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[.]+$', '') AS station,
    (CASE WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d') END) AS t,
    (CASE WHEN regexp_full_match(regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS v
  FROM feed_rows WHERE lower(file_name) LIKE '%rainfall%' AND position('(1)' IN file_name) = 0 AND NOT starts_with(file_name, '.')
)
SELECT station, CAST(t AS DATE) AS day, count(DISTINCT t) AS hours_50, count(DISTINCT t) FILTER (WHERE v >= 100) AS hours_100, least(max(v), 400) AS peak_mm
FROM lines WHERE t IS NOT NULL AND v >= 50
GROUP BY station, day
