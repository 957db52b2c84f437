-- Every order header typed, with its load time and file.
SELECT
    upper(trim(order_id, ' ')) AS order_id,
    ordered.day AS order_date,
    upper(trim(customer_code, ' ')) AS customer_id,
    upper(trim(seller_id, ' ')) AS seller_id,
    _ingestion_timestamp AS loaded_at,
    _source_file AS source_file
FROM erp_order_headers AS h
LEFT JOIN date_readings AS ordered ON ordered.text = h.order_date
