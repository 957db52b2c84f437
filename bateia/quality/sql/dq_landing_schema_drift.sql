WITH headers AS (
    SELECT f.file_name, f.feed, expected, coalesce(names, []) AS names
    FROM landing_files AS f
    JOIN (VALUES
        ('erp_order_items', ['order_id', 'product_code', 'quantity', 'unit_price', 'total_item', 'item_status']),
        ('erp_order_headers', ['order_id', 'order_date', 'customer_code', 'seller_id']),
        ('sellers', ['seller_id', 'seller_name', 'canal_id', 'status', 'regional_code', 'hire_date']),
        ('legacy_regions', ['regional_code', 'active_flag', 'regional_name', 'manager_name', 'state'])
    ) AS feeds (feed, expected) USING (feed)
    LEFT JOIN landed_records AS r ON r.file_name = f.file_name AND line_number = 1
)
SELECT DISTINCT file_name, feed, column_name, if(list_contains(names, column_name), 'extra', 'missing') AS drift
FROM (SELECT *, unnest(expected || names) AS column_name FROM headers)
WHERE list_contains(names, column_name) <> list_contains(expected, column_name)
