WITH purchases AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM order_summary
    WHERE is_cancelled = 0 AND customer_id IS NOT NULL AND year(order_date) BETWEEN 2024 AND 2026
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention,
    sum(net_revenue)::DECIMAL(28, 2) AS net_revenue
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL) USING (cohort_month)
GROUP BY 1, 2, 3
