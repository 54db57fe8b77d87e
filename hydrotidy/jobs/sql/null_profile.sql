WITH files AS (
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
FROM files f LEFT JOIN lines l ON l.file_name = f.file_name LEFT JOIN missing m ON m.file_name = f.file_name
