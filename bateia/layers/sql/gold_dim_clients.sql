SELECT
    customer_id,
    if(customer_name <> '', customer_name, 'NÃO INFORMADO') AS customer_name,
    if(segment <> '', segment, 'NÃO INFORMADO') AS segment,
    if(company_size <> '', company_size, 'NÃO INFORMADO') AS company_size,
    if(city <> '', city, 'NÃO INFORMADO') AS city,
    if(state <> '', state, 'NÃO INFORMADO') AS state,
    known.customer_id IS NULL AS is_inferred
FROM (
    SELECT customer_id FROM refined_dim_clients
    UNION SELECT customer_id FROM latest_headers
    UNION SELECT customer_id FROM refined_fact_occurrences
)
LEFT JOIN refined_dim_clients AS known USING (customer_id)
WHERE customer_id IS NOT NULL
