WITH known AS (
    SELECT 'seller_id' AS key_column, seller_id AS key FROM refined_dim_sellers
    UNION SELECT 'customer_id', customer_id FROM refined_dim_clients
    UNION SELECT 'product_id', upper(product_code) FROM refined_dim_products
), used AS (
    SELECT key_column, key, count(*) AS item_rows, coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue
    FROM (
        SELECT
            unnest(['seller_id', 'customer_id', 'product_id']) AS key_column,
            unnest([seller_id, customer_id, product_id]) AS key,
            net_revenue
        FROM gold_fct_sales_master
    )
    GROUP BY ALL
), orphans AS (
    SELECT *, regexp_replace(key, '[^\p{L}\p{N}]', '', 'g') AS bare FROM used ANTI JOIN known USING (key_column, key)
)
SELECT
    orphans.key_column, orphans.key AS key_value, item_rows, net_revenue,
    min(known.key) AS suggested_key,
    count(*) AS candidate_count
FROM orphans
JOIN known ON known.key_column = orphans.key_column AND regexp_replace(known.key, '[^\p{L}\p{N}]', '', 'g') = bare
WHERE bare <> ''
GROUP BY ALL
