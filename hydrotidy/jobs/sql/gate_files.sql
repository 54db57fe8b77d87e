SELECT file_name, size_bytes, size_bytes < 300 AS skipped FROM feed_files WHERE header IS NOT NULL AND NOT starts_with(file_name, '.') AND position('(1)' IN file_name) = 0
