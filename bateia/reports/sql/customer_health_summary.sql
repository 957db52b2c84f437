SELECT
    customer_id, customer_name, segment, state,
    count(order_id) AS order_count,
    count(*) FILTER (is_cancelled = 1) AS cancelled_orders,
    count(*) FILTER (is_delayed = 1) AS delayed_orders,
    coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    coalesce(max(tickets), 0) AS ticket_count,
    coalesce(max(critical), 0) AS critical_tickets
FROM refined_dim_clients
LEFT JOIN order_summary USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(DISTINCT ticket_id) AS tickets,
        count(DISTINCT ticket_id) FILTER (is_critical = 1) AS critical
    FROM gold_fct_customer_experience
    GROUP BY customer_id
) USING (customer_id)
GROUP BY 1, 2, 3, 4
