WITH orders AS (
    SELECT order_id, item_count, net_revenue FROM order_summary
), versions AS (
    SELECT 'erp_order_headers' AS source_table, source_file, loaded_at, order_id, row_number() OVER (
        PARTITION BY order_id
        ORDER BY loaded_at DESC, order_date DESC, customer_id DESC, seller_id DESC, source_file DESC
    ) AS place
    FROM header_rows
    UNION ALL
    SELECT 'deliveries', source_file, loaded_at, order_id, row_number() OVER (
        PARTITION BY order_id
        ORDER BY delivered_at DESC, dispatched_at DESC, delivery_id DESC, shipping_cost DESC,
            carrier_name DESC, shipping_mode DESC, delivery_status DESC, source_file DESC
    )
    FROM notice_rows
), entries AS (
    SELECT source_table, source_file, loaded_at, item_count, net_revenue
    FROM versions
    LEFT JOIN orders ON orders.order_id = if(place = 1, versions.order_id, NULL)
    UNION ALL
    SELECT
        'erp_order_items', raw._source_file, raw._ingestion_timestamp,
        1, if(status_item = 'CANCELADO', 0, total_item_value)
    FROM item_rows
)
SELECT
    source_table,
    source_file,
    max(loaded_at) AS last_loaded_at,
    count(*) AS loaded_rows,
    count(item_count) AS used_rows,
    coalesce(sum(item_count), 0)::BIGINT AS fact_rows,
    coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue
FROM entries
GROUP BY ALL
