SELECT
    region_name, year, quarter,
    count(*) AS item_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(total_item_value), 0)::DECIMAL(28, 2) AS gross_value,
    coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue
FROM analytics_master_view
GROUP BY ALL
