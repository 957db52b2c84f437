WITH closing_headers AS (
    SELECT order_id, order_date AS reported_date
    FROM header_rows
    WHERE loaded_at < '2025-07-01'
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, order_date DESC)
), sales AS (
    SELECT
        coalesce(net_revenue, 0) AS amount,
        loaded_at < '2025-07-01' AS was_known,
        date_trunc('month', reported_date)::DATE AS old_month,
        date_trunc('month', order_date)::DATE AS new_month
    FROM sold_items
    LEFT JOIN closing_headers USING (order_id)
), entries AS (
    SELECT *, old_month IS NOT DISTINCT FROM order_month AS was_in, new_month IS NOT DISTINCT FROM order_month AS is_in
    FROM (SELECT *, unnest(list_distinct([old_month, new_month])) AS order_month FROM sales)
)
SELECT
    order_month,
    sum(if(was_known AND was_in, amount, 0))::DECIMAL(28, 2) AS reported_revenue,
    sum(if(NOT was_known AND is_in, amount, 0))::DECIMAL(28, 2) AS late_revenue,
    sum(if(was_known AND is_in AND NOT was_in, amount, 0))::DECIMAL(28, 2) AS moved_in,
    sum(if(was_known AND was_in AND NOT is_in, amount, 0))::DECIMAL(28, 2) AS moved_out,
    sum(if(is_in, amount, 0))::DECIMAL(28, 2) AS current_revenue
FROM entries
WHERE order_month < '2025-07-01'
GROUP BY order_month
