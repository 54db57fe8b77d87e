SELECT file_name, CAST(p AS INTEGER) AS position, header[p] AS raw_name,
  regexp_replace(regexp_replace(header[p], '[\r\n]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS clean_name
FROM (SELECT file_name, header, unnest(range(1, len(header) + 1)) AS p FROM feed_files WHERE header IS NOT NULL)
