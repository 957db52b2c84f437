SELECT
    table_name,
    column_name,
    count(loaded_at) AS row_count,
    count(loaded_at) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length
FROM raw_values
GROUP BY table_name, column_name
