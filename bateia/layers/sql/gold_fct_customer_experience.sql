SELECT
    ticket_id, order_id, customer_id, created_at,
    if(occurrence_type <> '', occurrence_type, 'NÃO INFORMADO') AS occurrence_type,
    if(severity <> '', severity, 'NÃO INFORMADO') AS severity,
    if(ticket_status <> '', ticket_status, 'NÃO INFORMADO') AS ticket_status,
    if(severity = 'HIGH', 1, 0) AS is_critical
FROM refined_fact_occurrences
