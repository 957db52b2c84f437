WITH items AS (
    SELECT
        * EXCLUDE (raw),
        raw._ingestion_timestamp AS loaded_at,
        min(raw._ingestion_timestamp) OVER (
            PARTITION BY order_id, product_id, quantity, unit_price, total_item_value, status_item
        ) AS first_loaded_at
    FROM item_rows
    WHERE order_id IS NOT NULL
)
SELECT
    order_id, product_id, quantity, unit_price, total_item_value, status_item, first_loaded_at,
    max(loaded_at) AS last_loaded_at,
    count(*) AS resent_rows,
    coalesce(sum(total_item_value) FILTER (status_item <> 'CANCELADO'), 0)::DECIMAL(38, 2) AS overstated_revenue
FROM items
WHERE loaded_at > first_loaded_at
GROUP BY ALL
