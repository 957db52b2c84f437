SELECT 'refined_dim_products' AS table_name, count(*) AS row_count, count(DISTINCT product_code) AS distinct_ids
FROM refined_dim_products
UNION ALL SELECT 'refined_dim_clients', count(*), count(DISTINCT customer_id) FROM refined_dim_clients
UNION ALL SELECT 'refined_dim_regions', count(*), count(DISTINCT regional_code) FROM refined_dim_regions
UNION ALL SELECT 'refined_dim_sellers', count(*), count(DISTINCT seller_id) FROM refined_dim_sellers
UNION ALL SELECT 'refined_fact_sales', count(*), count(DISTINCT order_id) FROM refined_fact_sales
UNION ALL SELECT 'refined_fact_logistics', count(*), count(DISTINCT delivery_id) FROM refined_fact_logistics
UNION ALL SELECT 'refined_fact_occurrences', count(*), count(DISTINCT ticket_id) FROM refined_fact_occurrences
