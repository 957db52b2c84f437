-- The sales fact, with each item's load time.
SELECT
    order_id, order_date, customer_id, seller_id, product_id,
    if(status_item <> '', status_item, 'NÃO INFORMADO') AS status_item,
    if(shipping_mode <> '', shipping_mode, 'NÃO INFORMADO') AS shipping_mode,
    if(carrier_name <> '', carrier_name, 'NÃO INFORMADO') AS carrier_name,
    coalesce(shipping_cost, 0) AS shipping_cost,
    quantity, total_item_value, dispatched_at, delivered_at, lead_time_days,
    (status_item = 'CANCELADO')::INTEGER AS is_cancelled,
    if(status_item = 'CANCELADO', 0, total_item_value) AS net_revenue,
    raw._ingestion_timestamp AS loaded_at
FROM item_rows
LEFT JOIN latest_headers USING (order_id)
LEFT JOIN chosen_deliveries USING (order_id)
