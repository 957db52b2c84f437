-- The unquoted fields of every delimited line, header included, beside its file's column names.
SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY line_number) AS names
FROM (
    SELECT
        file_name,
        feed,
        line_number,
        list_transform(
            regexp_extract_all(line || separator, replace('("(?:[^"]|"")*"|[^;]*)[;]', ';', separator), 1),
            lambda field: if(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM landed_lines
    JOIN landed_separators USING (file_name, feed)
    WHERE separator IS NOT NULL
)
