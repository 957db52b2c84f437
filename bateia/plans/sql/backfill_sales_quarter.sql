WITH early_headers AS (
    SELECT upper(trim(h.order_id, ' ')) AS order_id, ordered.day AS early_date
    FROM erp_order_headers AS h
    LEFT JOIN date_readings AS ordered ON ordered.text = h.order_date
    WHERE _ingestion_timestamp < DATE '2025-07-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY upper(trim(h.order_id, ' ')) ORDER BY _ingestion_timestamp DESC, ordered.day DESC
    )
), first_load AS (
    SELECT date_trunc('quarter', early_date)::DATE AS quarter_start, net_revenue
    FROM sold_items
    LEFT JOIN early_headers USING (order_id)
    WHERE loaded_at < DATE '2025-07-01'
), both_states AS (
    SELECT *, false AS is_after FROM first_load
    UNION ALL
    SELECT *, true FROM first_load WHERE quarter_start IS DISTINCT FROM DATE '2025-04-01'
    UNION ALL
    SELECT DATE '2025-04-01', net_revenue, true FROM sold_items WHERE order_date BETWEEN '2025-04-01' AND '2025-06-30'
)
SELECT
    quarter_start,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    coalesce(sum(net_revenue) FILTER (NOT is_after), 0)::DECIMAL(28, 2) AS revenue_before,
    coalesce(sum(net_revenue) FILTER (is_after), 0)::DECIMAL(28, 2) AS revenue_after
FROM both_states
GROUP BY quarter_start
