WITH observations AS (
    SELECT *, [customer_name, segment, company_size, city, state] AS attributes
    FROM client_rows
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id, loaded_at ORDER BY attributes DESC)
), changes AS (
    SELECT * FROM observations
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT
    customer_id,
    (row_number() OVER in_time)::INTEGER AS version,
    customer_name, segment, company_size, city, state,
    loaded_at AS valid_from,
    lead(loaded_at) OVER in_time AS valid_to,
    lead(loaded_at) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY loaded_at)
