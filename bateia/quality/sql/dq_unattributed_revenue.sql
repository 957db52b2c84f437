WITH sales AS (
    SELECT
        *,
        CASE WHEN seller_id IS NULL THEN 'NO_SELLER' WHEN s.seller_id IS NULL THEN 'UNKNOWN_SELLER' END AS seller_cause
    FROM gold_fct_sales_master
    LEFT JOIN seller_profiles AS s USING (seller_id)
    LEFT JOIN current_products USING (product_id)
    LEFT JOIN gold_dim_calendar ON date_key = order_date
), gaps (view_column, cause, net_revenue) AS (
    SELECT 'year', if(order_date IS NULL, 'NO_DATE', 'OUTSIDE_CALENDAR'), net_revenue FROM sales WHERE year IS NULL
    UNION ALL
    SELECT 'channel_name', coalesce(seller_cause, 'UNKNOWN_CHANNEL'), net_revenue FROM sales WHERE channel_name IS NULL
    UNION ALL
    SELECT 'region_name', coalesce(seller_cause, 'NO_REGION'), net_revenue FROM sales WHERE region_name IS NULL
    UNION ALL
    SELECT 'category', if(product_id IS NULL, 'NO_PRODUCT', 'UNKNOWN_PRODUCT'), net_revenue
    FROM sales WHERE category IS NULL
)
SELECT view_column, cause, count(*) AS item_count, coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue
FROM gaps
GROUP BY ALL
