WITH sanitized AS (SELECT file_name, line_no, regexp_replace(regexp_replace(station, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS station, regexp_replace(regexp_replace(agency, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS agency, regexp_replace(regexp_replace(state, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS state, regexp_replace(regexp_replace(district, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS district, regexp_replace(regexp_replace(river, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS river, regexp_replace(regexp_replace(basin, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS basin, regexp_replace(regexp_replace(latitude, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS latitude, regexp_replace(regexp_replace(longitude, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS longitude, regexp_replace(regexp_replace(sample_date, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS sample_date, regexp_replace(regexp_replace(conductivity, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS conductivity, regexp_replace(regexp_replace(colour, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS colour, regexp_replace(regexp_replace(odour, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS odour, regexp_replace(regexp_replace(turbidity, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS turbidity, regexp_replace(regexp_replace(temperature, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS temperature, regexp_replace(regexp_replace(total_solids, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS total_solids, regexp_replace(regexp_replace(bod, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS bod, regexp_replace(regexp_replace(cod, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS cod, regexp_replace(regexp_replace(fecal_coliform, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS fecal_coliform, regexp_replace(regexp_replace(total_coliform, '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS total_coliform FROM quality_samples),
dated AS (SELECT file_name, line_no, coalesce(strftime((CASE WHEN regexp_full_match(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y %H:%M') WHEN regexp_full_match(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S') WHEN regexp_full_match(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M') WHEN regexp_full_match(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d-%m-%Y') WHEN regexp_full_match(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') WHEN regexp_full_match(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(sample_date, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d') END), '%Y-%m-%d %H:%M:%S'), sample_date) AS sample_date_text FROM sanitized),
tidy AS (
  SELECT DISTINCT s.file_name, s.line_no, s.station, s.agency, s.state, s.district, s.river, s.basin, s.latitude, s.longitude, s.conductivity, s.colour, s.odour, s.turbidity, s.temperature, s.total_solids, s.bod, s.cod, s.fecal_coliform, s.total_coliform, d.sample_date_text AS sample_date
  FROM sanitized s JOIN dated d ON d.file_name = s.file_name AND d.line_no = s.line_no
),
kept AS (SELECT file_name, min(line_no) AS line_no FROM tidy GROUP BY file_name, station, agency, state, district, river, basin, latitude, longitude, sample_date, conductivity, colour, odour, turbidity, temperature, total_solids, bod, cod, fecal_coliform, total_coliform)
SELECT t.file_name, t.line_no, t.station, t.state, t.district, t.sample_date, t.conductivity, t.colour, t.total_solids, t.bod, t.total_coliform
FROM tidy t JOIN kept k ON k.file_name = t.file_name AND k.line_no = t.line_no
