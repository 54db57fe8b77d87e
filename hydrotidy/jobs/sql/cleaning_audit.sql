WITH files AS (
  SELECT file_name, size_bytes, list_transform(header, lambda h: regexp_replace(regexp_replace(h, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS names FROM feed_files WHERE (header IS NOT NULL AND ((lower(file_name) LIKE '%rainfall%' OR starts_with(lower(file_name), 'rwl_') OR starts_with(lower(file_name), 'river_discharge_') OR starts_with(lower(file_name), 'reservoir_storage_') OR starts_with(lower(file_name), 'gwl_') OR starts_with(lower(file_name), 'humidity_') OR starts_with(lower(file_name), 'temperature_') OR starts_with(lower(file_name), 'suspended_sediments_')) AND position('(1)' IN file_name) = 0) AND NOT starts_with(file_name, '.'))
),
plan AS (SELECT file_name, size_bytes,
  (list_position(names, 'Data Acquisition Time') IS NOT NULL OR len(list_filter(names, lambda n: lower(n) LIKE '%time%' OR lower(n) LIKE '%date%')) > 0) AS has_time,
  len(list_filter(names, lambda n: lower(n) LIKE '%station%')) > 0 AS has_station,
  list_filter(list_transform(names, lambda n: CASE WHEN starts_with(n, 'Is_') THEN NULL
       WHEN lower(n) LIKE '%groundwater%' OR lower(n) LIKE '%gwl%' THEN 'Groundwater_Level_m'
       WHEN lower(n) LIKE '%rainfall%' THEN 'Hourly_Rainfall_mm'
       WHEN lower(n) LIKE '%discharge%' THEN 'River_Discharge_m3sec'
       WHEN lower(n) LIKE '%storage%' THEN 'Reservoir_Storage_mcm'
       WHEN lower(n) LIKE '%water level%' OR lower(n) LIKE '%rwl%' THEN 'Water_Level_m' END), lambda m: m IS NOT NULL)[1] AS m
  FROM files),
st AS (SELECT file_name, coalesce(m, 'Metric_Value') AS metric,
  CASE WHEN size_bytes < 300 THEN 'skipped' WHEN NOT has_time THEN 'failed' ELSE 'cleaned' END AS status FROM plan),
lines AS (
  SELECT *, regexp_replace(regexp_replace(station, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[.]+$', '') AS station_clean, (CASE WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d') END) AS t,
         (CASE WHEN regexp_full_match(regexp_replace(latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS lat, (CASE WHEN regexp_full_match(regexp_replace(longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS lon, (CASE WHEN regexp_full_match(regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS v
  FROM feed_rows WHERE ((lower(file_name) LIKE '%rainfall%' OR starts_with(lower(file_name), 'rwl_') OR starts_with(lower(file_name), 'river_discharge_') OR starts_with(lower(file_name), 'reservoir_storage_') OR starts_with(lower(file_name), 'gwl_') OR starts_with(lower(file_name), 'humidity_') OR starts_with(lower(file_name), 'temperature_') OR starts_with(lower(file_name), 'suspended_sediments_')) AND position('(1)' IN file_name) = 0)
),
kk AS (SELECT file_name, CASE WHEN has_station THEN station_clean END AS s, t, CASE WHEN NOT has_station THEN line_no END AS solo, count(*) AS n, arg_min(lat IS NULL, line_no) AS lat_null, arg_min(v IS NULL, line_no) AS v_null FROM lines JOIN plan USING (file_name) WHERE t IS NOT NULL GROUP BY ALL),
agg AS (SELECT file_name, sum(n - 1) AS dups, count(*) AS kept, count(*) FILTER (WHERE lat_null) AS ml, count(*) FILTER (WHERE v_null) AS mv FROM kk GROUP BY file_name),
tot AS (SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE t IS NULL) AS bad FROM lines GROUP BY file_name)
SELECT st.file_name, st.metric,
  CASE WHEN st.status = 'cleaned' THEN CAST(coalesce(tot.rows, 0) AS BIGINT) END AS rows_before,
  CASE WHEN st.status = 'cleaned' THEN CAST(coalesce(tot.bad, 0) AS BIGINT) END AS invalid_times,
  CASE WHEN st.status = 'cleaned' THEN CAST(coalesce(agg.dups, 0) AS BIGINT) END AS duplicates_removed,
  CASE WHEN st.status = 'cleaned' THEN CAST(coalesce(agg.kept, 0) AS BIGINT) END AS rows_after,
  CASE WHEN st.status = 'cleaned' THEN CAST(coalesce(agg.ml, 0) AS BIGINT) END AS missing_lat,
  CASE WHEN st.status = 'cleaned' THEN CAST(coalesce(agg.mv, 0) AS BIGINT) END AS missing_value,
  st.status
FROM st LEFT JOIN tot USING (file_name) LEFT JOIN agg USING (file_name)
