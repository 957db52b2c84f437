WITH workbook AS (
    SELECT
        upper(trim(w.customer_id, ' ')) AS customer_id,
        coalesce(upper(trim(nome_cliente, ' ')), '') AS customer_name,
        coalesce(upper(trim(segmento, ' ')), '') AS segment,
        coalesce(upper(trim(porte, ' ')), '') AS company_size,
        coalesce(upper(trim(cidade, ' ')), '') AS city,
        coalesce(long_name, upper(trim(estado, ' ')), '') AS state
    FROM crm_workbook AS w
    LEFT JOIN state_spellings ON spelling = upper(trim(estado, ' '))
    WHERE trim(w.customer_id, ' ') <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY upper(trim(w.customer_id, ' ')) ORDER BY sheet_row DESC)
)
SELECT
    entry.*,
    CASE WHEN client.customer_id IS NULL THEN 'inserted' WHEN client = entry THEN 'unchanged' ELSE 'updated' END
        AS action
FROM workbook AS entry
LEFT JOIN refined_dim_clients AS client ON client.customer_id = entry.customer_id
UNION ALL
SELECT *, 'unchanged' FROM refined_dim_clients WHERE customer_id NOT IN (SELECT customer_id FROM workbook)
