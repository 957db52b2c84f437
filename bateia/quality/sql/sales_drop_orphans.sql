SELECT *
FROM refined_fact_sales
WHERE nullif(seller_id, '') IN (SELECT seller_id FROM refined_dim_sellers)
    AND nullif(customer_id, '') IN (SELECT customer_id FROM refined_dim_clients)
    AND nullif(product_id, '') IN (SELECT upper(product_code) FROM refined_dim_products)
