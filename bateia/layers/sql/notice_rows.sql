-- Every carrier notice typed, with its load time and file.
SELECT
    upper(trim(delivery_id, ' ')) AS delivery_id,
    upper(trim(order_ref, ' ')) AS order_id,
    upper(trim(carrier.mode, ' ')) AS shipping_mode,
    coalesce(upper(trim(carrier.name, ' ')), 'NAO INFORMADO') AS carrier_name,
    freight.amount AS shipping_cost,
    upper(trim(delivery_status, ' ')) AS delivery_status,
    sent.moment AS dispatched_at,
    arrived.moment AS delivered_at,
    _ingestion_timestamp AS loaded_at,
    _source_file AS source_file
FROM deliveries
LEFT JOIN amount_readings AS freight ON freight.text = cost
LEFT JOIN time_readings AS sent ON sent.text = timestamps.shipped_at
LEFT JOIN time_readings AS arrived ON arrived.text = timestamps.delivered_at
