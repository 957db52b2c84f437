SELECT sale.* EXCLUDE (loaded_at), coalesce(latest, loaded_at) AS last_change_at
FROM sold_items AS sale
LEFT JOIN (
    SELECT upper(trim(id, ' ')) AS order_id, max(_ingestion_timestamp) AS latest
    FROM (
        SELECT order_id AS id, _ingestion_timestamp FROM erp_order_items
        UNION ALL SELECT order_id, _ingestion_timestamp FROM erp_order_headers
        UNION ALL SELECT order_ref, _ingestion_timestamp FROM deliveries
    )
    GROUP BY 1
) USING (order_id)
