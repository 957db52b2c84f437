SELECT
    year, quarter, category,
    (row_number() OVER (PARTITION BY year, quarter, category ORDER BY net_revenue DESC, product_id))::INTEGER
        AS revenue_rank,
    product_id, product_name, quantity, net_revenue
FROM (
    SELECT
        year, quarter, category, product_id, product_name,
        coalesce(sum(quantity), 0)::BIGINT AS quantity,
        coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue
    FROM gold_fct_sales_master
    JOIN gold_dim_calendar ON date_key = order_date
    LEFT JOIN current_products USING (product_id)
    WHERE is_cancelled = 0 AND product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY revenue_rank <= 10
