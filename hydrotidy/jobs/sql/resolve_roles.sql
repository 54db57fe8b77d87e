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
), file_roles AS (
  SELECT file_name, unnest([
    {'role': 'station', 'exact': 'Station', 'k1': 'station', 'k2': 'site'},
    {'role': 'state', 'exact': 'State', 'k1': 'state', 'k2': NULL},
    {'role': 'district', 'exact': 'District', 'k1': 'district', 'k2': NULL},
    {'role': 'time', 'exact': 'Data Acquisition Time', 'k1': 'time', 'k2': 'date'},
    {'role': 'latitude', 'exact': 'Latitude', 'k1': 'lat', 'k2': NULL},
    {'role': 'longitude', 'exact': 'Longitude', 'k1': 'lon', 'k2': NULL}
  ]) AS r
  FROM feeds
), chosen AS (
  SELECT fr.file_name, fr.r.role AS role,
    coalesce(
      min(n.p) FILTER (WHERE n.name = fr.r.exact),
      min(n.p) FILTER (WHERE contains(lower(n.name), fr.r.k1) OR (fr.r.k2 IS NOT NULL AND contains(lower(n.name), fr.r.k2)))
    ) AS position
  FROM file_roles fr LEFT JOIN names n ON n.file_name = fr.file_name
  GROUP BY fr.file_name, fr.r.role
)
SELECT c.file_name, c.role, n.name AS column_name, CAST(c.position AS INTEGER) AS position
FROM chosen c LEFT JOIN names n ON n.file_name = c.file_name AND n.p = c.position
