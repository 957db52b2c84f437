SELECT *
FROM (
    SELECT occurrence_type, severity, count(DISTINCT ticket_id) AS ticket_count
    FROM gold_fct_customer_experience
    GROUP BY ALL
)
JOIN (
    SELECT
        occurrence_type,
        severity,
        count(item_count) AS order_count,
        count(order_id) FILTER (item_count IS NULL) AS unmatched_orders,
        coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS revenue_at_risk,
        coalesce(sum(gross_value - net_revenue), 0)::DECIMAL(28, 2) AS cancelled_value
    FROM (SELECT DISTINCT occurrence_type, severity, order_id FROM gold_fct_customer_experience)
    LEFT JOIN order_summary USING (order_id)
    GROUP BY occurrence_type, severity
) USING (occurrence_type, severity)
