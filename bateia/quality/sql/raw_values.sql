-- Every business value of the raw tables in long form. Each column also has one row without a load time.
WITH one_row AS (SELECT NULL::TIMESTAMP AS _ingestion_timestamp),
flat_deliveries AS (
    SELECT * EXCLUDE (carrier, timestamps),
        carrier.mode AS "carrier.mode", carrier.name AS "carrier.name",
        timestamps.shipped_at AS "timestamps.shipped_at", timestamps.delivered_at AS "timestamps.delivered_at"
    FROM deliveries
), flat_products AS (
    SELECT * EXCLUDE (product, pricing),
        product.product_id AS "product.product_id", product.name AS "product.name",
        product.category AS "product.category", product.subcategory AS "product.subcategory",
        product.status AS "product.status",
        pricing.list_price AS "pricing.list_price", pricing.currency AS "pricing.currency"
    FROM product_dump
), records AS (
    SELECT 'erp_order_items' AS table_name, to_json(t) AS record
    FROM (FROM erp_order_items UNION ALL BY NAME FROM one_row) t
    UNION ALL SELECT 'erp_order_headers', to_json(t) FROM (FROM erp_order_headers UNION ALL BY NAME FROM one_row) t
    UNION ALL SELECT 'deliveries', to_json(t) FROM (FROM flat_deliveries UNION ALL BY NAME FROM one_row) t
    UNION ALL SELECT 'support_tickets', to_json(t) FROM (FROM support_tickets UNION ALL BY NAME FROM one_row) t
    UNION ALL SELECT 'product_dump', to_json(t) FROM (FROM flat_products UNION ALL BY NAME FROM one_row) t
    UNION ALL SELECT 'sellers', to_json(t) FROM (FROM sellers UNION ALL BY NAME FROM one_row) t
    UNION ALL SELECT 'sales_channels', to_json(t) FROM (FROM sales_channels UNION ALL BY NAME FROM one_row) t
    UNION ALL SELECT 'legacy_regions', to_json(t) FROM (FROM legacy_regions UNION ALL BY NAME FROM one_row) t
    UNION ALL SELECT 'crm_customers', to_json(t) FROM (FROM crm_customers UNION ALL BY NAME FROM one_row) t
)
SELECT table_name, column_name, record ->> ('/' || column_name) AS value, record ->> '_ingestion_timestamp' AS loaded_at
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
WHERE NOT starts_with(column_name, '_')
