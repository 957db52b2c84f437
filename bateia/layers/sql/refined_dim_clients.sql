SELECT * EXCLUDE (loaded_at)
FROM client_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY loaded_at DESC, customer_name DESC, segment DESC, company_size DESC, city DESC, state DESC
)
