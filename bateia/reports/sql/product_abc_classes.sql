SELECT
    product_id, net_revenue, revenue_rank,
    through / total AS cumulative_share,
    CASE
        WHEN (through - net_revenue) * 100 < total * 80 THEN 'A'
        WHEN (through - net_revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT *, row_number() OVER ranked AS revenue_rank, sum(net_revenue) OVER ranked AS through,
        sum(net_revenue) OVER () AS total
    FROM (SELECT product_id, sum(net_revenue)::DECIMAL(28, 2) AS net_revenue FROM gold_fct_sales_master GROUP BY ALL)
    WHERE product_id IS NOT NULL AND net_revenue > 0
    WINDOW ranked AS (ORDER BY net_revenue DESC, product_id)
)
