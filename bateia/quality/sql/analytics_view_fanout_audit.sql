-- Equal location rows are counted instead of joined one by one; all other joins are made in full.
WITH combinations AS (
    SELECT item, net_revenue, regional_name AS region_name, uf AS state, sum(coalesce(copies, 1)) AS combinations
    FROM (SELECT row_number() OVER () AS item, product_id, seller_id, net_revenue FROM gold_fct_sales_master)
    LEFT JOIN gold_dim_products USING (product_id)
    LEFT JOIN gold_dim_sellers USING (seller_id)
    LEFT JOIN (
        SELECT regional_code, regional_name, uf, count(*) AS copies FROM gold_dim_locations GROUP BY ALL
    ) USING (regional_code)
    GROUP BY ALL
)
SELECT
    region_name,
    state,
    sum(combinations)::BIGINT AS joined_rows,
    coalesce(sum(combinations::DECIMAL(20, 0) * net_revenue), 0)::DECIMAL(38, 2) AS joined_revenue,
    count(*) AS item_rows,
    coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS item_revenue
FROM combinations
GROUP BY region_name, state
