SELECT
    carrier_name,
    CASE WHEN lead_time_days > 3 THEN 'DELAYED' WHEN lead_time_days >= 0 THEN 'ON_TIME' ELSE 'UNKNOWN' END
        AS delivery_class,
    count(*) AS order_count,
    count(*) FILTER (has_ticket) AS orders_with_ticket,
    count(*) FILTER (has_critical) AS orders_with_critical,
    count(*) FILTER (has_ticket) / count(*) AS ticket_rate
FROM (
    SELECT
        *,
        order_id IN (SELECT order_id FROM gold_fct_customer_experience) AS has_ticket,
        order_id IN (SELECT order_id FROM gold_fct_customer_experience WHERE is_critical = 1) AS has_critical
    FROM order_summary
)
GROUP BY 1, 2
