WITH feeds AS (
  SELECT file_name, header FROM feed_files
  WHERE header IS NOT NULL AND (lower(file_name) LIKE '%rainfall%' OR starts_with(lower(file_name), 'rwl_')
    OR starts_with(lower(file_name), 'river_discharge_') OR starts_with(lower(file_name), 'reservoir_storage_')
    OR starts_with(lower(file_name), 'gwl_') OR starts_with(lower(file_name), 'humidity_')
    OR starts_with(lower(file_name), 'temperature_') OR starts_with(lower(file_name), 'suspended_sediments_'))
), names AS (
  SELECT file_name, p,
    regexp_replace(regexp_replace(header[p], '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS name
  FROM (SELECT file_name, header, unnest(range(1, len(header) + 1)) AS p FROM feeds)
), rules AS (
  SELECT file_name, p, name,
    CASE
      WHEN starts_with(name, 'Is_') THEN NULL
      WHEN contains(lower(name), 'groundwater') OR contains(lower(name), 'gwl') THEN 'Groundwater_Level_m'
      WHEN contains(lower(name), 'rainfall') THEN 'Hourly_Rainfall_mm'
      WHEN contains(lower(name), 'discharge') THEN 'River_Discharge_m3sec'
      WHEN contains(lower(name), 'storage') THEN 'Reservoir_Storage_mcm'
      WHEN contains(lower(name), 'water level') OR contains(lower(name), 'rwl') THEN 'Water_Level_m'
    END AS metric
  FROM names
)
SELECT file_name,
  coalesce(arg_min(name, p) FILTER (WHERE metric IS NOT NULL), arg_max(name, p)) AS measure_column,
  coalesce(arg_min(metric, p) FILTER (WHERE metric IS NOT NULL), 'Metric_Value') AS metric
FROM rules
GROUP BY file_name
