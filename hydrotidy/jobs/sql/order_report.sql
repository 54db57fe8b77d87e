SELECT file_name, CAST(row_number() OVER (ORDER BY CAST(file_name AS BLOB)) AS INTEGER) AS position FROM feed_files WHERE (header IS NOT NULL AND ((lower(file_name) LIKE '%rainfall%' OR starts_with(lower(file_name), 'rwl_') OR starts_with(lower(file_name), 'river_discharge_') OR starts_with(lower(file_name), 'reservoir_storage_') OR starts_with(lower(file_name), 'gwl_') OR starts_with(lower(file_name), 'humidity_') OR starts_with(lower(file_name), 'temperature_') OR starts_with(lower(file_name), 'suspended_sediments_')) AND position('(1)' IN file_name) = 0) AND NOT starts_with(file_name, '.'))
