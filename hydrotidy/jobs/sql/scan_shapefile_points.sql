SELECT archive_name, record_no, x AS longitude, y AS latitude, CAST(len(attrs) AS INTEGER) AS n_attrs FROM gis_features WHERE lower(archive_name) LIKE '%.zip' AND x IS NOT NULL AND y IS NOT NULL
