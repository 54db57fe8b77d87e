WITH s0 AS (SELECT file_name, line_no, regexp_replace(regexp_replace(station, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS station, regexp_replace(regexp_replace(agency, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS agency, regexp_replace(regexp_replace(state, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS state, regexp_replace(regexp_replace(district, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS district, regexp_replace(regexp_replace(river, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS river, regexp_replace(regexp_replace(basin, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS basin, regexp_replace(regexp_replace(latitude, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS latitude, regexp_replace(regexp_replace(longitude, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS longitude, regexp_replace(regexp_replace(sample_date, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS sample_date, regexp_replace(regexp_replace(conductivity, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS conductivity, regexp_replace(regexp_replace(colour, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS colour, regexp_replace(regexp_replace(odour, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS odour, regexp_replace(regexp_replace(turbidity, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS turbidity, regexp_replace(regexp_replace(temperature, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS temperature, regexp_replace(regexp_replace(total_solids, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS total_solids, regexp_replace(regexp_replace(bod, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS bod, regexp_replace(regexp_replace(cod, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS cod, regexp_replace(regexp_replace(fecal_coliform, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS fecal_coliform, regexp_replace(regexp_replace(total_coliform, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS total_coliform FROM quality_samples),
flags AS (SELECT bool_and(station IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(station, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(station, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_station, bool_and(agency IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(agency, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(agency, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_agency, bool_and(state IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(state, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(state, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_state, bool_and(district IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(district, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(district, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_district, bool_and(river IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(river, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(river, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_river, bool_and(basin IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(basin, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(basin, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_basin, bool_and(latitude IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_latitude, bool_and(longitude IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_longitude, bool_and(sample_date IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_sample_date, bool_and(conductivity IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(conductivity, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(conductivity, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_conductivity, bool_and(colour IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(colour, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(colour, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_colour, bool_and(odour IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(odour, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(odour, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_odour, bool_and(turbidity IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(turbidity, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(turbidity, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_turbidity, bool_and(temperature IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(temperature, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(temperature, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_temperature, bool_and(total_solids IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(total_solids, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(total_solids, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_total_solids, bool_and(bod IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(bod, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(bod, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_bod, bool_and(cod IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(cod, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cod, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_cod, bool_and(fecal_coliform IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(fecal_coliform, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(fecal_coliform, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_fecal_coliform, bool_and(total_coliform IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(total_coliform, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(total_coliform, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS n_total_coliform FROM s0),
keyed AS (SELECT s.file_name, s.line_no, {'station': s.station, 'agency': s.agency, 'state': s.state, 'district': s.district, 'river': s.river, 'basin': s.basin, 'latitude': s.latitude, 'longitude': s.longitude, 'sample_date': s.sample_date, 'conductivity': s.conductivity, 'colour': s.colour, 'odour': s.odour, 'turbidity': s.turbidity, 'temperature': s.temperature, 'total_solids': s.total_solids, 'bod': s.bod, 'cod': s.cod, 'fecal_coliform': s.fecal_coliform, 'total_coliform': s.total_coliform} AS row_text, CASE WHEN f.n_station THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.station, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.station, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.station END AS k_station, CASE WHEN f.n_agency THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.agency, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.agency, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.agency END AS k_agency, CASE WHEN f.n_state THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.state, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.state, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.state END AS k_state, CASE WHEN f.n_district THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.district, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.district, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.district END AS k_district, CASE WHEN f.n_river THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.river, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.river, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.river END AS k_river, CASE WHEN f.n_basin THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.basin, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.basin, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.basin END AS k_basin, CASE WHEN f.n_latitude THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.latitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.latitude END AS k_latitude, CASE WHEN f.n_longitude THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.longitude, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.longitude END AS k_longitude, CASE WHEN f.n_sample_date THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.sample_date END AS k_sample_date, CASE WHEN f.n_conductivity THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.conductivity, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.conductivity, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.conductivity END AS k_conductivity, CASE WHEN f.n_colour THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.colour, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.colour, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.colour END AS k_colour, CASE WHEN f.n_odour THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.odour, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.odour, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.odour END AS k_odour, CASE WHEN f.n_turbidity THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.turbidity, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.turbidity, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.turbidity END AS k_turbidity, CASE WHEN f.n_temperature THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.temperature, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.temperature, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.temperature END AS k_temperature, CASE WHEN f.n_total_solids THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.total_solids, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.total_solids, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.total_solids END AS k_total_solids, CASE WHEN f.n_bod THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.bod, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.bod, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.bod END AS k_bod, CASE WHEN f.n_cod THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.cod, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.cod, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.cod END AS k_cod, CASE WHEN f.n_fecal_coliform THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.fecal_coliform, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.fecal_coliform, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.fecal_coliform END AS k_fecal_coliform, CASE WHEN f.n_total_coliform THEN CAST((CASE WHEN regexp_full_match(regexp_replace(s.total_coliform, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.total_coliform, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS VARCHAR) ELSE s.total_coliform END AS k_total_coliform FROM s0 s JOIN flags f ON true),
classes AS (SELECT arg_min(row_text, {'f': file_name, 'l': line_no}) AS r FROM keyed GROUP BY k_station, k_agency, k_state, k_district, k_river, k_basin, k_latitude, k_longitude, k_sample_date, k_conductivity, k_colour, k_odour, k_turbidity, k_temperature, k_total_solids, k_bod, k_cod, k_fecal_coliform, k_total_coliform)
SELECT r.station AS station, r.agency AS agency, r.state AS state, r.district AS district, r.river AS river, r.basin AS basin, r.latitude AS latitude, r.longitude AS longitude, r.sample_date AS sample_date, r.conductivity AS conductivity, r.colour AS colour, r.odour AS odour, r.turbidity AS turbidity, r.temperature AS temperature, r.total_solids AS total_solids, r.bod AS bod, r.cod AS cod, r.fecal_coliform AS fecal_coliform, r.total_coliform AS total_coliform FROM classes
