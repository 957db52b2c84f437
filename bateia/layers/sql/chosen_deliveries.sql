-- The carrier notice that counts for each order. Descending order puts nulls last.
SELECT *, (delivered_at::DATE - dispatched_at::DATE)::INTEGER AS lead_time_days
FROM refined_fact_logistics
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY delivered_at DESC, dispatched_at DESC, delivery_id DESC, shipping_cost DESC,
        carrier_name DESC, shipping_mode DESC, delivery_status DESC
)
