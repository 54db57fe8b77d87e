SELECT file_name, min(line_no) AS line_no FROM quality_samples
GROUP BY file_name, station, agency, state, district, river, basin, latitude, longitude, sample_date, conductivity, colour, odour, turbidity, temperature, total_solids, bod, cod, fecal_coliform, total_coliform
