SELECT f.file_name, coalesce(ds.state, f.file_name) AS state, es.rows, es.valid,
  CAST(coalesce(ev.events_50, 0) AS BIGINT) AS events_50, CAST(coalesce(ev.events_100, 0) AS BIGINT) AS events_100,
  CAST(coalesce(cs.stations, 0) AS BIGINT) AS stations, es.coords_ok, fr.date_span, es.status
FROM feed_files f
LEFT JOIN (WITH lines AS (
  SELECT *, regexp_replace(regexp_replace(station, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[.]+$', '') AS station_clean, (CASE WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d') END) AS t,
         (CASE WHEN regexp_full_match(regexp_replace(latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS lat, (CASE WHEN regexp_full_match(regexp_replace(longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS lon, (CASE WHEN regexp_full_match(regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS v
  FROM feed_rows WHERE ((lower(file_name) LIKE '%rainfall%' OR starts_with(lower(file_name), 'rwl_') OR starts_with(lower(file_name), 'river_discharge_') OR starts_with(lower(file_name), 'reservoir_storage_') OR starts_with(lower(file_name), 'gwl_') OR starts_with(lower(file_name), 'humidity_') OR starts_with(lower(file_name), 'temperature_') OR starts_with(lower(file_name), 'suspended_sediments_')) AND position('(1)' IN file_name) = 0)
)
SELECT file_name, coalesce(arg_min(state, line_no) FILTER (WHERE state IS NOT NULL), file_name) AS state FROM lines GROUP BY file_name) ds ON ds.file_name = f.file_name
LEFT JOIN (WITH rain AS (SELECT r.*, (CASE WHEN regexp_full_match(regexp_replace(r.reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r.reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS v FROM feed_rows r WHERE r.file_name IN (SELECT file_name FROM feed_files WHERE (header IS NOT NULL AND lower(file_name) LIKE '%rainfall%' AND position('(1)' IN file_name) = 0 AND NOT starts_with(file_name, '.')))),
s AS (SELECT file_name, count(*) AS n, count(v) AS valid, bool_and(coalesce((CASE WHEN regexp_full_match(regexp_replace(latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) > 0 AND (CASE WHEN regexp_full_match(regexp_replace(longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) > 0, false)) AS ok FROM rain GROUP BY file_name),
j AS (SELECT f.file_name, CAST(coalesce(s.n, 0) AS BIGINT) AS rows, CAST(coalesce(s.valid, 0) AS BIGINT) AS valid, coalesce(s.ok, true) AS coords_ok
      FROM feed_files f LEFT JOIN s USING (file_name) WHERE (f.header IS NOT NULL AND lower(f.file_name) LIKE '%rainfall%' AND position('(1)' IN f.file_name) = 0 AND NOT starts_with(f.file_name, '.')))
SELECT file_name, rows, valid, coords_ok,
  CASE WHEN rows >= 1000 AND valid > 500 AND coords_ok THEN '[ELIGIBLE]' WHEN rows > 0 THEN '[LOW SAMPLES - Needs Imputation]' ELSE '[NOT ELIGIBLE]' END AS status
FROM j) es ON es.file_name = f.file_name
LEFT JOIN (WITH rain AS (SELECT r.*, (CASE WHEN regexp_full_match(regexp_replace(r.reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r.reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS v FROM feed_rows r WHERE r.file_name IN (SELECT file_name FROM feed_files WHERE (header IS NOT NULL AND lower(file_name) LIKE '%rainfall%' AND position('(1)' IN file_name) = 0 AND NOT starts_with(file_name, '.'))))
SELECT file_name, CAST(count(*) FILTER (WHERE v >= 50) AS BIGINT) AS events_50, CAST(count(*) FILTER (WHERE v >= 100) AS BIGINT) AS events_100
FROM rain GROUP BY file_name) ev ON ev.file_name = f.file_name
LEFT JOIN (WITH lines AS (
  SELECT *, regexp_replace(regexp_replace(station, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[.]+$', '') AS station_clean, (CASE WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d') END) AS t,
         (CASE WHEN regexp_full_match(regexp_replace(latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS lat, (CASE WHEN regexp_full_match(regexp_replace(longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS lon, (CASE WHEN regexp_full_match(regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS v
  FROM feed_rows WHERE ((lower(file_name) LIKE '%rainfall%' OR starts_with(lower(file_name), 'rwl_') OR starts_with(lower(file_name), 'river_discharge_') OR starts_with(lower(file_name), 'reservoir_storage_') OR starts_with(lower(file_name), 'gwl_') OR starts_with(lower(file_name), 'humidity_') OR starts_with(lower(file_name), 'temperature_') OR starts_with(lower(file_name), 'suspended_sediments_')) AND position('(1)' IN file_name) = 0)
) SELECT file_name, CAST(count(DISTINCT station) AS BIGINT) AS stations FROM lines GROUP BY file_name) cs ON cs.file_name = f.file_name
LEFT JOIN (SELECT f.file_name, CASE WHEN f.size_bytes >= 1048576 THEN (CAST(((CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1048576 AS HUGEINT)) + CASE WHEN 2 * (CAST(f.size_bytes * 100 AS HUGEINT) - (CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1048576 AS HUGEINT)) * CAST(1048576 AS HUGEINT)) > CAST(1048576 AS HUGEINT) OR (2 * (CAST(f.size_bytes * 100 AS HUGEINT) - (CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1048576 AS HUGEINT)) * CAST(1048576 AS HUGEINT)) = CAST(1048576 AS HUGEINT) AND (CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1048576 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) // 100 AS VARCHAR) || '.' || lpad(CAST(((CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1048576 AS HUGEINT)) + CASE WHEN 2 * (CAST(f.size_bytes * 100 AS HUGEINT) - (CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1048576 AS HUGEINT)) * CAST(1048576 AS HUGEINT)) > CAST(1048576 AS HUGEINT) OR (2 * (CAST(f.size_bytes * 100 AS HUGEINT) - (CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1048576 AS HUGEINT)) * CAST(1048576 AS HUGEINT)) = CAST(1048576 AS HUGEINT) AND (CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1048576 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) % 100 AS VARCHAR), 2, '0')) || ' MB' ELSE (CAST(((CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1024 AS HUGEINT)) + CASE WHEN 2 * (CAST(f.size_bytes * 100 AS HUGEINT) - (CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1024 AS HUGEINT)) * CAST(1024 AS HUGEINT)) > CAST(1024 AS HUGEINT) OR (2 * (CAST(f.size_bytes * 100 AS HUGEINT) - (CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1024 AS HUGEINT)) * CAST(1024 AS HUGEINT)) = CAST(1024 AS HUGEINT) AND (CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1024 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) // 100 AS VARCHAR) || '.' || lpad(CAST(((CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1024 AS HUGEINT)) + CASE WHEN 2 * (CAST(f.size_bytes * 100 AS HUGEINT) - (CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1024 AS HUGEINT)) * CAST(1024 AS HUGEINT)) > CAST(1024 AS HUGEINT) OR (2 * (CAST(f.size_bytes * 100 AS HUGEINT) - (CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1024 AS HUGEINT)) * CAST(1024 AS HUGEINT)) = CAST(1024 AS HUGEINT) AND (CAST(f.size_bytes * 100 AS HUGEINT) // CAST(1024 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) % 100 AS VARCHAR), 2, '0')) || ' KB' END AS size_text, CASE WHEN coalesce(np.rows, 0) = 0 THEN '0.00' ELSE (CAST(((CAST(np.missing_cells * 10000 AS HUGEINT) // CAST(np.rows * np.cols AS HUGEINT)) + CASE WHEN 2 * (CAST(np.missing_cells * 10000 AS HUGEINT) - (CAST(np.missing_cells * 10000 AS HUGEINT) // CAST(np.rows * np.cols AS HUGEINT)) * CAST(np.rows * np.cols AS HUGEINT)) > CAST(np.rows * np.cols AS HUGEINT) OR (2 * (CAST(np.missing_cells * 10000 AS HUGEINT) - (CAST(np.missing_cells * 10000 AS HUGEINT) // CAST(np.rows * np.cols AS HUGEINT)) * CAST(np.rows * np.cols AS HUGEINT)) = CAST(np.rows * np.cols AS HUGEINT) AND (CAST(np.missing_cells * 10000 AS HUGEINT) // CAST(np.rows * np.cols AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) // 100 AS VARCHAR) || '.' || lpad(CAST(((CAST(np.missing_cells * 10000 AS HUGEINT) // CAST(np.rows * np.cols AS HUGEINT)) + CASE WHEN 2 * (CAST(np.missing_cells * 10000 AS HUGEINT) - (CAST(np.missing_cells * 10000 AS HUGEINT) // CAST(np.rows * np.cols AS HUGEINT)) * CAST(np.rows * np.cols AS HUGEINT)) > CAST(np.rows * np.cols AS HUGEINT) OR (2 * (CAST(np.missing_cells * 10000 AS HUGEINT) - (CAST(np.missing_cells * 10000 AS HUGEINT) // CAST(np.rows * np.cols AS HUGEINT)) * CAST(np.rows * np.cols AS HUGEINT)) = CAST(np.rows * np.cols AS HUGEINT) AND (CAST(np.missing_cells * 10000 AS HUGEINT) // CAST(np.rows * np.cols AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) % 100 AS VARCHAR), 2, '0')) END AS missing_pct_text, CASE WHEN ex.min_time IS NULL OR ex.max_time IS NULL THEN 'N/A' ELSE strftime(ex.min_time, '%Y-%m-%d') || ' to ' || strftime(ex.max_time, '%Y-%m-%d') END AS date_span
FROM feed_files f
LEFT JOIN (WITH files AS (
  SELECT file_name, len(header) AS cols,
    list_transform(header, lambda h: regexp_replace(regexp_replace(h, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS names
  FROM feed_files
  WHERE header IS NOT NULL AND position('(1)' IN file_name) = 0
    AND (lower(file_name) LIKE '%rainfall%' OR starts_with(lower(file_name), 'rwl_') OR starts_with(lower(file_name), 'river_discharge_')
      OR starts_with(lower(file_name), 'reservoir_storage_') OR starts_with(lower(file_name), 'gwl_') OR starts_with(lower(file_name), 'humidity_')
      OR starts_with(lower(file_name), 'temperature_') OR starts_with(lower(file_name), 'suspended_sediments_'))
),
entries AS (
  SELECT file_name, p, CASE WHEN p = cols THEN 'reading' ELSE CASE names[p]
    WHEN 'SlNo' THEN 'sl_no' WHEN 'Station' THEN 'station' WHEN 'Site Name' THEN 'station' WHEN 'Agency' THEN 'agency'
    WHEN 'State LGD Code' THEN 'state_lgd_code' WHEN 'State' THEN 'state' WHEN 'District LGD Code' THEN 'district_lgd_code'
    WHEN 'District' THEN 'district' WHEN 'Tehsil' THEN 'tehsil' WHEN 'Block' THEN 'block' WHEN 'Village' THEN 'village'
    WHEN 'River' THEN 'river' WHEN 'Basin' THEN 'basin' WHEN 'Latitude' THEN 'latitude' WHEN 'Longitude' THEN 'longitude'
    WHEN 'Is_DischargeDataAvailable' THEN 'discharge_flag' WHEN 'Data Acquisition Time' THEN 'acq_time' WHEN 'Date' THEN 'acq_time' END END AS col
  FROM (SELECT file_name, cols, names, unnest(range(1, cols + 1)) AS p FROM files)
),
cells AS (
  SELECT e.file_name, CASE e.col
    WHEN 'sl_no' THEN r.sl_no WHEN 'station' THEN r.station WHEN 'agency' THEN r.agency WHEN 'state_lgd_code' THEN r.state_lgd_code
    WHEN 'state' THEN r.state WHEN 'district_lgd_code' THEN r.district_lgd_code WHEN 'district' THEN r.district WHEN 'tehsil' THEN r.tehsil
    WHEN 'block' THEN r.block WHEN 'village' THEN r.village WHEN 'river' THEN r.river WHEN 'basin' THEN r.basin
    WHEN 'latitude' THEN r.latitude WHEN 'longitude' THEN r.longitude WHEN 'discharge_flag' THEN r.discharge_flag
    WHEN 'acq_time' THEN r.acq_time WHEN 'reading' THEN r.reading END AS cell
  FROM entries e JOIN feed_rows r ON r.file_name = e.file_name
),
missing AS (
  SELECT file_name, count(*) FILTER (WHERE cell IS NULL OR regexp_replace(cell, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') = '' OR cell IN ('NA', 'N/A', 'null', 'NaN')) AS missing_cells
  FROM cells GROUP BY file_name
),
lines AS (
  SELECT file_name, count(*) AS n,
    count(*) FILTER (WHERE reading IS NULL OR regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') = '' OR reading IN ('NA', 'N/A', 'null', 'NaN')) AS rain_missing,
    count(*) FILTER (WHERE regexp_full_match(regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS rain_valid
  FROM feed_rows GROUP BY file_name
)
SELECT f.file_name, CAST(coalesce(l.n, 0) AS BIGINT) AS rows, CAST(f.cols AS INTEGER) AS cols, CAST(coalesce(m.missing_cells, 0) AS BIGINT) AS missing_cells,
  CASE WHEN coalesce(l.n, 0) = 0 THEN 0.0 ELSE 100.0 * m.missing_cells / (l.n * f.cols) END AS missing_pct,
  CASE WHEN lower(f.file_name) LIKE '%rainfall%' THEN CAST(coalesce(l.rain_missing, 0) AS BIGINT) END AS rain_missing,
  CASE WHEN lower(f.file_name) LIKE '%rainfall%' THEN CAST(coalesce(l.rain_valid, 0) AS BIGINT) END AS rain_valid
FROM files f LEFT JOIN lines l ON l.file_name = f.file_name LEFT JOIN missing m ON m.file_name = f.file_name) np ON np.file_name = f.file_name
LEFT JOIN (WITH lines AS (
  SELECT *, regexp_replace(regexp_replace(station, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[.]+$', '') AS station_clean, (CASE WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d') END) AS t,
         (CASE WHEN regexp_full_match(regexp_replace(latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS lat, (CASE WHEN regexp_full_match(regexp_replace(longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS lon, (CASE WHEN regexp_full_match(regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS v
  FROM feed_rows WHERE ((lower(file_name) LIKE '%rainfall%' OR starts_with(lower(file_name), 'rwl_') OR starts_with(lower(file_name), 'river_discharge_') OR starts_with(lower(file_name), 'reservoir_storage_') OR starts_with(lower(file_name), 'gwl_') OR starts_with(lower(file_name), 'humidity_') OR starts_with(lower(file_name), 'temperature_') OR starts_with(lower(file_name), 'suspended_sediments_')) AND position('(1)' IN file_name) = 0)
)
SELECT file_name, min(t) AS min_time, max(t) AS max_time, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM lines GROUP BY file_name) ex ON ex.file_name = f.file_name
WHERE f.header IS NOT NULL AND (lower(f.file_name) LIKE '%rainfall%' OR starts_with(lower(f.file_name), 'rwl_') OR starts_with(lower(f.file_name), 'river_discharge_') OR starts_with(lower(f.file_name), 'reservoir_storage_') OR starts_with(lower(f.file_name), 'gwl_') OR starts_with(lower(f.file_name), 'humidity_') OR starts_with(lower(f.file_name), 'temperature_') OR starts_with(lower(f.file_name), 'suspended_sediments_')) AND NOT starts_with(f.file_name, '.') AND position('(1)' IN f.file_name) = 0) fr ON fr.file_name = f.file_name
WHERE f.header IS NOT NULL AND lower(f.file_name) LIKE '%rainfall%' AND NOT starts_with(f.file_name, '.') AND position('(1)' IN f.file_name) = 0
