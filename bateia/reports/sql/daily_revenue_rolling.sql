WITH days AS (
    SELECT
        grid.category,
        date_key,
        count(sale.order_date) AS item_count,
        coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue
    FROM (
        SELECT category, unnest((SELECT list(date_key) FROM gold_dim_calendar)) AS date_key
        FROM (SELECT DISTINCT category FROM analytics_master_view WHERE year IS NOT NULL)
    ) AS grid
    LEFT JOIN analytics_master_view AS sale
        ON sale.category IS NOT DISTINCT FROM grid.category AND order_date = date_key
    GROUP BY ALL
)
SELECT
    *,
    (sum(net_revenue) OVER (PARTITION BY category ORDER BY date_key ROWS 6 PRECEDING))::DECIMAL(28, 2) AS revenue_7d,
    (sum(net_revenue) OVER (PARTITION BY category ORDER BY date_key ROWS 27 PRECEDING))::DECIMAL(28, 2) AS revenue_28d
FROM days
