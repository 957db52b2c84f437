SELECT 'gold_dim_locations' AS table_name, count(*) AS row_count, count(DISTINCT seller_id) AS distinct_ids
FROM gold_dim_locations
UNION ALL SELECT 'gold_dim_products', count(*), count(DISTINCT product_id) FROM gold_dim_products
UNION ALL SELECT 'gold_dim_calendar', count(*), count(DISTINCT date_key) FROM gold_dim_calendar
UNION ALL SELECT 'gold_dim_sellers', count(*), count(DISTINCT seller_id) FROM gold_dim_sellers
UNION ALL SELECT 'gold_fct_sales_master', count(*), count(DISTINCT order_id) FROM gold_fct_sales_master
UNION ALL SELECT 'gold_fct_customer_experience', count(*), count(DISTINCT ticket_id) FROM gold_fct_customer_experience
