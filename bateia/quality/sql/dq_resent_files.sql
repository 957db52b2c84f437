SELECT
    file_name, feed, landed_at,
    first(file_name) OVER copies AS original_file,
    first(landed_at) OVER copies AS original_landed_at
FROM landing_files
WHERE content <> ''
WINDOW copies AS (PARTITION BY feed, content ORDER BY landed_at, file_name)
QUALIFY file_name <> original_file
