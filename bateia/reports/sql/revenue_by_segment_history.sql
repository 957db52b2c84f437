SELECT
    if(version.segment = '', 'NÃO INFORMADO', version.segment) AS segment_at_order,
    if(today.segment = '', 'NÃO INFORMADO', today.segment) AS current_segment,
    count(DISTINCT sale.customer_id) AS customer_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue
FROM gold_fct_sales_master AS sale
LEFT JOIN refined_dim_clients AS today ON today.customer_id = sale.customer_id
LEFT JOIN dim_clients_history AS version
    ON version.customer_id = sale.customer_id
    AND valid_from::DATE <= order_date
    AND order_date < coalesce(valid_to::DATE, DATE 'infinity')
GROUP BY ALL
