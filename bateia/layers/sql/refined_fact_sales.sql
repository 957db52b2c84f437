SELECT order_id, order_date, customer_id, seller_id, product_id, quantity, unit_price, total_item_value, status_item
FROM item_rows
LEFT JOIN latest_headers USING (order_id)
