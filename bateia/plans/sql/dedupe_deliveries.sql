SELECT order_id, delivered_at, dispatched_at, delivery_id, shipping_cost, carrier_name, shipping_mode, delivery_status
FROM chosen_deliveries
