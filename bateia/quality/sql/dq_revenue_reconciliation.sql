SELECT *, gross_value - cancelled_value = gold_revenue AND gold_revenue = view_revenue AS is_balanced
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        count(status_item) AS item_rows,
        count(status_item) - count(total_item_value) AS unpriced_rows,
        coalesce(sum(total_item_value), 0)::DECIMAL(28, 2) AS gross_value,
        coalesce(sum(total_item_value) FILTER (status_item = 'CANCELADO'), 0)::DECIMAL(28, 2) AS cancelled_value,
        coalesce(sum(in_gold), 0)::DECIMAL(28, 2) AS gold_revenue,
        coalesce(sum(in_view), 0)::DECIMAL(28, 2) AS view_revenue
    FROM (
        SELECT order_date, status_item, total_item_value FROM refined_fact_sales
        UNION ALL BY NAME SELECT order_date, net_revenue AS in_gold FROM gold_fct_sales_master
        UNION ALL BY NAME SELECT order_date, net_revenue AS in_view FROM analytics_master_view
    )
    GROUP BY 1
)
