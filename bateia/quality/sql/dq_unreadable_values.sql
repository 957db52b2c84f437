WITH lost (table_name, column_name, value) AS (
    SELECT 'erp_order_items', 'quantity', raw.quantity FROM item_rows WHERE quantity IS NULL
    UNION ALL
    SELECT 'erp_order_items', 'unit_price', raw.unit_price FROM item_rows WHERE unit_price IS NULL
    UNION ALL
    SELECT 'erp_order_items', 'total_item', raw.total_item FROM item_rows WHERE total_item_value IS NULL
    UNION ALL
    SELECT 'erp_order_headers', 'order_date', order_date
    FROM erp_order_headers LEFT JOIN date_readings ON text = order_date WHERE day IS NULL
    UNION ALL
    SELECT 'sellers', 'hire_date', hire_date
    FROM sellers LEFT JOIN date_readings ON text = hire_date WHERE day IS NULL
    UNION ALL
    SELECT 'deliveries', 'cost', cost
    FROM deliveries LEFT JOIN amount_readings ON text = cost WHERE amount IS NULL
    UNION ALL
    SELECT 'deliveries', 'timestamps.shipped_at', timestamps.shipped_at
    FROM deliveries LEFT JOIN time_readings ON text = timestamps.shipped_at WHERE moment IS NULL
    UNION ALL
    SELECT 'deliveries', 'timestamps.delivered_at', timestamps.delivered_at
    FROM deliveries LEFT JOIN time_readings ON text = timestamps.delivered_at WHERE moment IS NULL
    UNION ALL
    SELECT 'support_tickets', 'created_at', created_at
    FROM support_tickets LEFT JOIN time_readings ON text = created_at WHERE moment IS NULL
    UNION ALL
    SELECT 'product_dump', 'pricing.list_price', pricing.list_price
    FROM product_dump LEFT JOIN amount_readings ON text = pricing.list_price WHERE amount IS NULL
    UNION ALL
    SELECT 'product_dump', 'updated_at', updated_at FROM product_versions WHERE last_api_update IS NULL
)
SELECT
    table_name,
    column_name,
    regexp_replace(regexp_replace(value, '\pL+', 'A', 'g'), '[0-9]+', '9', 'g') AS shape,
    count(*) AS row_count,
    min(value) AS example
FROM lost
WHERE value IS NOT NULL
GROUP BY ALL
