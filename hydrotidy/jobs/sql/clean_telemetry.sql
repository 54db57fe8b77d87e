WITH files AS (SELECT file_name, size_bytes, list_transform(header, lambda h: regexp_replace(regexp_replace(h, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS names FROM feed_files WHERE (header IS NOT NULL AND ((lower(file_name) LIKE '%rainfall%' OR starts_with(lower(file_name), 'rwl_') OR starts_with(lower(file_name), 'river_discharge_') OR starts_with(lower(file_name), 'reservoir_storage_') OR starts_with(lower(file_name), 'gwl_') OR starts_with(lower(file_name), 'humidity_') OR starts_with(lower(file_name), 'temperature_') OR starts_with(lower(file_name), 'suspended_sediments_')) AND position('(1)' IN file_name) = 0) AND NOT starts_with(file_name, '.'))),
plan AS (SELECT file_name, coalesce(list_filter(list_transform(names, lambda n: CASE WHEN starts_with(n, 'Is_') THEN NULL WHEN lower(n) LIKE '%groundwater%' OR lower(n) LIKE '%gwl%' THEN 'Groundwater_Level_m' WHEN lower(n) LIKE '%rainfall%' THEN 'Hourly_Rainfall_mm' WHEN lower(n) LIKE '%discharge%' THEN 'River_Discharge_m3sec' WHEN lower(n) LIKE '%storage%' THEN 'Reservoir_Storage_mcm' WHEN lower(n) LIKE '%water level%' OR lower(n) LIKE '%rwl%' THEN 'Water_Level_m' END), lambda m: m IS NOT NULL)[1], 'Metric_Value') AS metric, (list_position(names, 'Station') IS NOT NULL OR len(list_filter(names, lambda n: lower(n) LIKE '%station%')) > 0) AS has_station
         FROM files WHERE size_bytes >= 300 AND (list_position(names, 'Data Acquisition Time') IS NOT NULL OR len(list_filter(names, lambda n: lower(n) LIKE '%time%' OR lower(n) LIKE '%date%')) > 0)),
lines AS (
  SELECT r.*, p.metric, p.has_station, regexp_replace(regexp_replace(r.station, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[.]+$', '') AS station_clean, (CASE WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M') WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M') WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y') WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d') END) AS t,
         (CASE WHEN regexp_full_match(regexp_replace(r.latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r.latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS lat0, (CASE WHEN regexp_full_match(regexp_replace(r.longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r.longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS lon0, (CASE WHEN regexp_full_match(regexp_replace(r.reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(r.reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS v
  FROM feed_rows r JOIN plan p USING (file_name) WHERE (CASE WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M') WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M') WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y') WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(r.acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d') END) IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name, CASE WHEN has_station THEN station_clean END, t, CASE WHEN NOT has_station THEN line_no END ORDER BY line_no) AS rn FROM lines),
kept0 AS (SELECT * FROM ranked WHERE rn = 1),
centred AS (SELECT k.*, coalesce(k.lat0, c.latitude) AS lat_d, coalesce(k.lon0, c.longitude) AS lon_d FROM kept0 k LEFT JOIN district_centres c ON c.district = upper(regexp_replace(k.district, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'))),
fs AS (SELECT file_name, bool_or(lat0 IS NULL) AS el, median(lat_d) AS mlat, median(lon_d) AS mlon FROM centred GROUP BY file_name),
kept AS (SELECT c.*, CASE WHEN fs.el THEN coalesce(c.lat_d, fs.mlat, 20.0) ELSE c.lat0 END AS lat,
                CASE WHEN fs.el THEN coalesce(c.lon_d, fs.mlon, 78.0) ELSE c.lon0 END AS lon FROM centred c JOIN fs USING (file_name)),
carry_in AS (SELECT * FROM kept WHERE metric <> 'Hourly_Rainfall_mm' AND has_station),
ff AS (SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY file_name, station_clean ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM carry_in),
bf AS (SELECT *, first_value(f IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b FROM ff),
bm AS (SELECT file_name, median(b) AS mb FROM bf GROUP BY file_name),
carried AS (SELECT bf.*, coalesce(bf.b, bm.mb, 0.0) AS value FROM bf JOIN bm USING (file_name)),
filled AS (
  SELECT file_name, line_no, station_clean, has_station, state, district, tehsil, block, river, basin, lat, lon, t, metric,
         coalesce(CASE WHEN v < 0 THEN 0.0 WHEN v > 400 THEN 400.0 ELSE v END, 0.0) AS value FROM kept WHERE metric = 'Hourly_Rainfall_mm'
  UNION ALL
  SELECT file_name, line_no, station_clean, has_station, state, district, tehsil, block, river, basin, lat, lon, t, metric, coalesce(v, 0.0)
  FROM kept WHERE metric <> 'Hourly_Rainfall_mm' AND NOT has_station
  UNION ALL
  SELECT file_name, line_no, station_clean, has_station, state, district, tehsil, block, river, basin, lat, lon, t, metric, value FROM carried
)
SELECT file_name, line_no, CASE WHEN has_station THEN station_clean ELSE 'General' END AS station, regexp_replace(state, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS state,
  upper(regexp_replace(district, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS district, coalesce(tehsil, '-') AS tehsil, coalesce(block, '-') AS block, coalesce(river, '-') AS river,
  coalesce(basin, '-') AS basin, round_even(lat, 6) AS latitude, round_even(lon, 6) AS longitude, t AS acquisition_time, metric,
  round_even(value, 3) AS value
FROM filled
