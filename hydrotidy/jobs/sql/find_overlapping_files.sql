WITH feeds AS (
  SELECT file_name, size_bytes, list_transform(header, lambda h: regexp_replace(regexp_replace(h, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS names
  FROM feed_files
  WHERE header IS NOT NULL AND regexp_matches(lower(file_name), 'rainfall|^(rwl|river_discharge|reservoir_storage|gwl|humidity|temperature|suspended_sediments)_')
), metrics AS (
  SELECT *, list_transform(names, lambda n: CASE
    WHEN starts_with(n, 'Is_') THEN NULL
    WHEN regexp_matches(lower(n), 'groundwater|gwl') THEN 'Groundwater_Level_m'
    WHEN contains(lower(n), 'rainfall') THEN 'Hourly_Rainfall_mm'
    WHEN contains(lower(n), 'discharge') THEN 'River_Discharge_m3sec'
    WHEN contains(lower(n), 'storage') THEN 'Reservoir_Storage_mcm'
    WHEN regexp_matches(lower(n), 'water level|rwl') THEN 'Water_Level_m' END) AS found
  FROM feeds
), files AS (
  SELECT file_name, coalesce(list_filter(found, lambda m: m IS NOT NULL)[1], 'Metric_Value') AS metric,
    coalesce(list_filter(names, lambda n, i: found[i] IS NOT NULL)[1], names[-1]) AS measure,
    size_bytes >= 300 AND NOT contains(file_name, '(1)') AND NOT starts_with(file_name, '.')
      AND len(list_filter(names, lambda n: regexp_matches(lower(n), 'time|date'))) > 0 AS cleaned
  FROM metrics
), trimmed AS (
  SELECT f.*, line_no, regexp_replace(regexp_replace(station, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[.]+$', '') AS station,
    regexp_replace(acq_time, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS time_text, regexp_replace(reading, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS number_text
  FROM feed_rows JOIN files f USING (file_name)
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(time_text, '\d\d([-/])\d\d[-/]\d{4}( \d\d:\d\d(:\d\d)?)?|\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') THEN try_strptime(time_text,
      ['%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d-%m-%Y', '%d/%m/%Y', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS t,
    CASE WHEN regexp_full_match(number_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(number_text AS DOUBLE) END AS number
  FROM trimmed
), readings AS (
  SELECT file_name, measure, station, t, arg_min(number, line_no) AS v
  FROM timed WHERE station <> '' AND t IS NOT NULL AND number IS NOT NULL
  GROUP BY ALL
), totals AS (SELECT file_name, count(*) AS n FROM readings GROUP BY file_name)
SELECT a.file_name AS file_a, b.file_name AS file_b, any_value(x.n) AS readings_a, any_value(y.n) AS readings_b, count(*) AS shared,
  count(*) FILTER (WHERE a.v = b.v) AS agreeing, min(a.t) AS first_time, max(a.t) AS last_time
FROM readings a JOIN readings b ON a.measure = b.measure AND a.station = b.station AND a.t = b.t AND a.file_name < b.file_name
JOIN totals x ON x.file_name = a.file_name JOIN totals y ON y.file_name = b.file_name
GROUP BY a.file_name, b.file_name
