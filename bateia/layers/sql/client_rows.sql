-- Every CRM row, cleaned, with its load time.
SELECT
    upper(trim(customer_id, ' ')) AS customer_id,
    upper(trim(nome_cliente, ' ')) AS customer_name,
    upper(trim(segmento, ' ')) AS segment,
    upper(trim(porte, ' ')) AS company_size,
    upper(trim(cidade, ' ')) AS city,
    coalesce(long_name, upper(trim(estado, ' '))) AS state,
    _ingestion_timestamp AS loaded_at
FROM crm_customers
LEFT JOIN state_spellings ON spelling = upper(trim(estado, ' '))
