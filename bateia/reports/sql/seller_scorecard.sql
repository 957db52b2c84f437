SELECT *, rank() OVER (PARTITION BY region_name ORDER BY net_revenue DESC) AS region_rank
FROM (
    SELECT
        seller_id, channel_name, region_name,
        count(order_id) AS order_count,
        count(DISTINCT customer_id) AS customer_count,
        coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue,
        avg(is_cancelled) AS cancel_rate,
        avg(is_delayed) AS delay_rate
    FROM seller_profiles
    LEFT JOIN order_summary USING (seller_id)
    GROUP BY ALL
)
