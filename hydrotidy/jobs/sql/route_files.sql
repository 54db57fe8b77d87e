SELECT file_name, CASE
  WHEN lower(file_name) LIKE '%karnataka_man_reservoir%' THEN 'reservoir'
  WHEN lower(file_name) LIKE '%rainfall%' THEN 'rainfall'
  WHEN starts_with(lower(file_name), 'swq_') THEN 'water_quality'
  WHEN starts_with(lower(file_name), 'river_discharge_') OR starts_with(lower(file_name), 'reservoir_storage_') OR starts_with(lower(file_name), 'rwl_') THEN 'hydrology'
  WHEN starts_with(lower(file_name), 'humidity_') OR starts_with(lower(file_name), 'temperature_') OR starts_with(lower(file_name), 'gwl_') OR starts_with(lower(file_name), 'suspended_sediments_') THEN 'climate'
  ELSE 'generic' END AS route
FROM feed_files WHERE header IS NOT NULL AND NOT starts_with(file_name, '.')
