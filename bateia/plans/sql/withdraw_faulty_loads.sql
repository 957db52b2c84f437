WITH withdrawn AS (
    SELECT order_id, count(*) AS withdrawn_rows
    FROM (
        SELECT order_id, loaded_at FROM sold_items
        UNION ALL SELECT order_id, loaded_at FROM header_rows
        UNION ALL SELECT order_id, loaded_at FROM notice_rows
    )
    WHERE loaded_at::DATE BETWEEN '2025-06-02' AND '2025-06-15'
    GROUP BY order_id
), kept_headers AS (
    SELECT * FROM header_rows
    WHERE loaded_at::DATE NOT BETWEEN '2025-06-02' AND '2025-06-15'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY loaded_at DESC, order_date DESC, customer_id DESC, seller_id DESC
    )
), kept_notices AS (
    SELECT * FROM notice_rows
    WHERE loaded_at::DATE NOT BETWEEN '2025-06-02' AND '2025-06-15'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY delivered_at DESC, dispatched_at DESC, delivery_id DESC, shipping_cost DESC, carrier_name DESC
    )
), totals AS (
    SELECT
        order_id, count(*) AS items_before, count(*) FILTER (stays) AS items_after,
        sum(net_revenue) AS revenue_before, sum(net_revenue) FILTER (stays) AS revenue_after
    FROM (SELECT *, loaded_at::DATE NOT BETWEEN '2025-06-02' AND '2025-06-15' AS stays FROM sold_items)
    GROUP BY order_id
)
SELECT
    withdrawn.order_id, withdrawn_rows,
    coalesce(items_before, 0) AS items_before,
    coalesce(items_after, 0) AS items_after,
    coalesce(revenue_before, 0)::DECIMAL(28, 2) AS revenue_before,
    coalesce(revenue_after, 0)::DECIMAL(28, 2) AS revenue_after,
    order_date, customer_id, seller_id,
    if(items_after > 0, if(carrier_name <> '', carrier_name, 'NÃO INFORMADO'), NULL) AS carrier_name,
    if(items_after > 0, coalesce(shipping_cost, 0), NULL) AS shipping_cost,
    delivered_at
FROM withdrawn
LEFT JOIN totals ON totals.order_id IS NOT DISTINCT FROM withdrawn.order_id
LEFT JOIN kept_headers ON kept_headers.order_id = if(items_after > 0, totals.order_id, NULL)
LEFT JOIN kept_notices ON kept_notices.order_id = if(items_after > 0, totals.order_id, NULL)
