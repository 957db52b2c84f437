SELECT
    upper(trim(ticket_id, ' ')) AS ticket_id,
    upper(trim(order_id, ' ')) AS order_id,
    upper(trim(customer_code, ' ')) AS customer_id,
    upper(trim(event_type, ' ')) AS occurrence_type,
    upper(trim(severity, ' ')) AS severity,
    upper(trim(status, ' ')) AS ticket_status,
    opened.moment AS created_at
FROM support_tickets AS t
LEFT JOIN time_readings AS opened ON opened.text = t.created_at
