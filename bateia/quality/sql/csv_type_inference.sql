SELECT
    file_name,
    place::INTEGER AS column_position,
    column_name,
    count(value) AS value_count,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN bool_and(is_whole) AND count(try_cast(value AS INTEGER)) = count(value) THEN 'int'
        WHEN bool_and(is_whole) AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
        WHEN bool_and(is_dashed) AND count(try_cast(value AS DATE)) = count(value) THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM (
    SELECT
        file_name,
        place,
        names[place] AS column_name,
        if(line_number > 1, nullif(fields[place], ''), NULL) AS value,
        regexp_full_match(value, '[+-]?[0-9]+') AS is_whole,
        regexp_full_match(value, '\d{4}-\d\d-\d\d') AS is_dashed
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM landed_records WHERE feed <> 'legacy_regions')
)
GROUP BY file_name, place, column_name
