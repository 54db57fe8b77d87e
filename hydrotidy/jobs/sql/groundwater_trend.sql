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
), lines AS (
  SELECT station, measure, metric, t, file_name, line_no,
    CASE WHEN metric = 'Hourly_Rainfall_mm' AND number IS NOT NULL THEN greatest(0, least(400, number)) ELSE number END AS v
  FROM timed WHERE cleaned AND station <> '' AND t IS NOT NULL
), readings AS (
  SELECT station, measure, t, arg_min(v, (file_name, line_no)) AS v FROM lines WHERE v IS NOT NULL GROUP BY ALL
), months AS (
  SELECT station, measure, CAST(date_trunc('month', t) AS DATE) AS month, median(v) AS level
  FROM readings WHERE measure IN (SELECT measure FROM files WHERE metric = 'Groundwater_Level_m')
  GROUP BY ALL
), pairs AS (
  SELECT a.station, a.measure, (b.level - a.level) / date_diff('month', a.month, b.month) * 12 AS slope
  FROM months a JOIN months b ON b.station = a.station AND b.measure = a.measure AND b.month > a.month
), slopes AS (
  SELECT station, measure, median(slope) AS trend_per_year, count(*) FILTER (WHERE slope > 0) AS rises, count(*) FILTER (WHERE slope < 0) AS falls
  FROM pairs GROUP BY ALL
)
SELECT station, measure, count(*) AS months, min(month) AS first_month, max(month) AS last_month, any_value(trend_per_year) AS trend_per_year,
  any_value(rises) AS rises, any_value(falls) AS falls
FROM months JOIN slopes USING (station, measure)
GROUP BY station, measure
