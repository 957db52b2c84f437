SELECT
    order_id, order_date, customer_id, seller_id, shipping_mode, carrier_name, shipping_cost,
    dispatched_at, delivered_at, lead_time_days,
    count(*) AS item_count,
    coalesce(sum(total_item_value), 0)::DECIMAL(28, 2) AS gross_value,
    coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue,
    min(is_cancelled) AS is_cancelled,
    if(lead_time_days > 3, 1, 0) AS is_delayed
FROM gold_fct_sales_master
WHERE order_id IS NOT NULL
GROUP BY ALL
