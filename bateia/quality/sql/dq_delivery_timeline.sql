SELECT
    delivery_id, order_id, order_date, dispatched_at, delivered_at,
    CASE
        WHEN dispatched_at IS NULL THEN 'NO_DISPATCH_TIME'
        WHEN delivery_status = 'DELIVERED' AND delivered_at IS NULL THEN 'NO_DELIVERY_TIME'
        WHEN delivered_at::DATE < dispatched_at::DATE THEN 'DELIVERED_BEFORE_DISPATCH'
        WHEN dispatched_at::DATE < order_date THEN 'DISPATCHED_BEFORE_ORDER'
    END AS issue
FROM refined_fact_logistics
LEFT JOIN latest_headers USING (order_id)
WHERE issue IS NOT NULL
