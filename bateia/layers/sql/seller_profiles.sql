-- Each seller's latest channel and region.
SELECT seller_id, canal_name AS channel_name, region_name, state
FROM (
    SELECT * FROM seller_rows
    WHERE seller_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY seller_id ORDER BY loaded_at DESC, regional_code DESC, canal_name DESC)
)
LEFT JOIN (
    SELECT regional_code, min(regional_name) AS region_name, string_agg(DISTINCT uf, ',' ORDER BY uf) AS state
    FROM gold_dim_locations
    GROUP BY regional_code
) USING (regional_code)
