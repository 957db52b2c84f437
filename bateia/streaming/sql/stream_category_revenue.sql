SELECT
    loaded_at::DATE AS load_date,
    category,
    count(*) AS item_count,
    count(*) FILTER (is_cancelled = 1) AS cancelled_items,
    coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue
FROM sold_items
LEFT JOIN current_products USING (product_id)
GROUP BY 1, 2
