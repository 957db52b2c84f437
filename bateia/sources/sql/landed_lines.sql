-- The non-blank lines of every file in the inbox, numbered from 1.
SELECT file_name, feed, line, row_number() OVER (PARTITION BY file_name ORDER BY place) AS line_number
FROM (
    SELECT file_name, feed, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines FROM landing_files
    )
)
WHERE trim(line, ' ') <> ''
