WITH children AS (
    SELECT 'sales_seller' AS relation, seller_id AS id,
        seller_id IN (SELECT seller_id FROM refined_dim_sellers) AS found
    FROM refined_fact_sales
    UNION ALL
    SELECT 'sales_customer', customer_id, customer_id IN (SELECT customer_id FROM refined_dim_clients)
    FROM refined_fact_sales
    UNION ALL
    SELECT 'sales_product', product_id, product_id IN (SELECT upper(product_code) FROM refined_dim_products)
    FROM refined_fact_sales
    UNION ALL
    SELECT 'delivery_order', order_id, order_id IN (SELECT order_id FROM refined_fact_sales)
    FROM refined_fact_logistics
    UNION ALL
    SELECT 'ticket_order', order_id, order_id IN (SELECT order_id FROM refined_fact_sales)
    FROM refined_fact_occurrences
    UNION ALL
    SELECT 'ticket_customer', customer_id, customer_id IN (SELECT customer_id FROM refined_dim_clients)
    FROM refined_fact_occurrences
    UNION ALL
    SELECT 'seller_region', regional_code, regional_code IN (SELECT regional_code FROM refined_dim_regions)
    FROM refined_dim_sellers
)
SELECT
    listed.relation,
    count(children.relation) AS child_rows,
    count(children.relation) - count(nullif(id, '')) AS missing_key_rows,
    count(nullif(id, '')) FILTER (found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT nullif(id, '')) FILTER (found IS NOT TRUE) AS orphan_keys
FROM (VALUES
    ('sales_seller'), ('sales_customer'), ('sales_product'), ('delivery_order'),
    ('ticket_order'), ('ticket_customer'), ('seller_region')
) AS listed (relation)
LEFT JOIN children ON children.relation = listed.relation
GROUP BY listed.relation
