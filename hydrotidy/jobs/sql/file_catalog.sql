WITH lined AS (SELECT DISTINCT file_name FROM feed_rows UNION SELECT DISTINCT file_name FROM reservoir_log UNION SELECT DISTINCT file_name FROM quality_samples)
SELECT file_name, size_bytes, CASE
  WHEN lower(file_name) LIKE '%karnataka_man_reservoir%' THEN 'reservoir_log'
  WHEN lower(file_name) LIKE '%rainfall%' THEN 'rainfall'
  WHEN starts_with(lower(file_name), 'swq_') THEN 'water_quality'
  WHEN starts_with(lower(file_name), 'river_velocity_discharge_') THEN 'velocity'
  WHEN starts_with(lower(file_name), 'rwl_') THEN 'river_level'
  WHEN starts_with(lower(file_name), 'dwa_') THEN 'waterbody_atlas'
  WHEN starts_with(lower(file_name), 'wb_') THEN 'wetland'
  WHEN starts_with(lower(file_name), 'dam.') THEN 'dam'
  WHEN lower(file_name) IN ('basin_cwc_shp.zip', 'district_nwic_geojson.zip', 'state_nwic_shp.zip', 'subdistrict_nwic_shp.zip', 'inter_basin_transfer_link_shp.zip') THEN 'boundary'
  ELSE 'other' END AS family,
  CASE WHEN starts_with(file_name, '.') OR position('(1)' IN file_name) > 0 THEN 'ignored'
       WHEN size_bytes < 300 THEN 'skipped'
       WHEN header IS NOT NULL AND file_name NOT IN (SELECT file_name FROM lined) THEN 'empty'
       ELSE 'processed' END AS status
FROM feed_files
