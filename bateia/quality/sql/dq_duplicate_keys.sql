SELECT
    source_table,
    upper(trim(id, ' ')) AS key_value,
    count(*) AS row_count,
    count(DISTINCT content) AS variant_count,
    min(_ingestion_timestamp) AS first_loaded_at,
    max(_ingestion_timestamp) AS last_loaded_at
FROM (
    SELECT 'erp_order_headers' AS source_table, order_id AS id, _ingestion_timestamp,
        [order_id, order_date, customer_code, seller_id] AS content
    FROM erp_order_headers
    UNION ALL
    SELECT 'deliveries', order_ref, _ingestion_timestamp,
        [delivery_id, order_ref, carrier.mode, carrier.name, cost, delivery_status,
            timestamps.shipped_at, timestamps.delivered_at]
    FROM deliveries
    UNION ALL
    SELECT 'support_tickets', ticket_id, _ingestion_timestamp,
        [ticket_id, order_id, customer_code, event_type, severity, status, created_at]
    FROM support_tickets
    UNION ALL
    SELECT 'product_dump', product.product_id, _ingestion_timestamp,
        [product.product_id, product.name, product.category, product.subcategory, product.status,
            pricing.list_price, pricing.currency, attributes, updated_at]
    FROM product_dump
    UNION ALL
    SELECT 'sellers', seller_id, _ingestion_timestamp,
        [seller_id, seller_name, canal_id, status, regional_code, hire_date]
    FROM sellers
    UNION ALL
    SELECT 'sales_channels', id_canal, _ingestion_timestamp, [id_canal, nome_canal]
    FROM sales_channels
    UNION ALL
    SELECT 'crm_customers', customer_id, _ingestion_timestamp,
        [customer_id, nome_cliente, segmento, porte, cidade, estado]
    FROM crm_customers
)
WHERE id IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
