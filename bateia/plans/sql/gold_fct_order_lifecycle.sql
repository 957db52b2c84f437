WITH notices AS (
    SELECT
        *,
        nullif(regexp_extract(delivery_status, '^(LOST|RETURNED|DELIVERED|IN TRANSIT)'), '') AS stated,
        coalesce(stated, if(delivered_at IS NULL, 'IN TRANSIT', 'DELIVERED')) AS outcome
    FROM notice_rows
), parcels AS (
    SELECT
        order_id,
        last(outcome ORDER BY outcome <> 'IN TRANSIT', stated IS NOT NULL, loaded_at, outcome) AS outcome,
        last(shipping_cost ORDER BY loaded_at, shipping_cost) FILTER (shipping_cost IS NOT NULL) AS shipping_cost,
        min(dispatched_at) AS dispatched_at,
        max(delivered_at) AS delivered_at
    FROM notices
    GROUP BY order_id, delivery_id
), shipments AS (
    SELECT
        order_id, count(*) AS parcels, sum(shipping_cost) AS freight, list(outcome) AS outcomes,
        bool_and(outcome = 'DELIVERED') AS is_complete, min(dispatched_at) AS first_dispatched_at,
        max(delivered_at) FILTER (outcome = 'DELIVERED') AS last_delivered_at
    FROM parcels
    GROUP BY order_id
), complaints AS (
    SELECT order_id, min(created_at) AS first_ticket_at FROM refined_fact_occurrences GROUP BY order_id
)
SELECT
    order_id, order_date, first_dispatched_at, last_delivered_at, first_ticket_at,
    CASE
        WHEN is_cancelled = 1 THEN 'CANCELLED'
        WHEN 'LOST' IN outcomes THEN 'LOST'
        WHEN 'RETURNED' IN outcomes THEN 'RETURNED'
        WHEN is_complete THEN 'DELIVERED'
        WHEN 'DELIVERED' IN outcomes THEN 'PARTLY_DELIVERED'
        WHEN parcels > 0 THEN 'IN_TRANSIT'
        ELSE 'AWAITING_DISPATCH'
    END AS stage,
    (first_dispatched_at::DATE - order_date)::INTEGER AS days_to_dispatch,
    if(is_complete, last_delivered_at::DATE - order_date, NULL)::INTEGER AS days_to_complete,
    coalesce(parcels, 0) AS parcel_count,
    coalesce(freight, 0)::DECIMAL(28, 2) AS freight_total,
    net_revenue
FROM order_summary
LEFT JOIN shipments USING (order_id)
LEFT JOIN complaints USING (order_id)
