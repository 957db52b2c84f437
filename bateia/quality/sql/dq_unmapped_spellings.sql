-- DuckDB counts edits in bytes, so every character outside ASCII first gets a one-byte stand-in.
WITH spellings AS (
    SELECT *, regexp_replace(translate(spelling, 'ÁÃ', 'ab'), '[^\x00-\x7F]', 'c', 'g') AS narrow
    FROM (
        SELECT 'crm_customers.estado' AS source_column, spelling, true AS is_known FROM state_spellings
        UNION ALL SELECT 'sellers.regional_code', spelling, true FROM region_spellings
        UNION ALL SELECT 'crm_customers.estado', upper(trim(estado, ' ')), false FROM crm_customers
        UNION ALL SELECT 'sellers.regional_code', upper(trim(regional_code, ' ')), false FROM sellers
    )
), unmapped AS (
    SELECT source_column, spelling, narrow, count(*) AS row_count
    FROM spellings
    WHERE spelling <> ''
    GROUP BY source_column, spelling, narrow
    HAVING NOT bool_or(is_known)
)
SELECT
    u.source_column,
    u.spelling,
    u.row_count,
    first(k.spelling ORDER BY levenshtein(k.narrow, u.narrow), k.spelling) AS suggestion
FROM unmapped AS u
LEFT JOIN spellings AS k
    ON k.is_known AND k.source_column = u.source_column AND length(u.spelling) >= 5
    AND levenshtein(k.narrow, u.narrow) <= 2
GROUP BY ALL
