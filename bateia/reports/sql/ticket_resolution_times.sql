WITH states AS (
    SELECT
        upper(trim(ticket_id, ' ')) AS ticket_id,
        coalesce(nullif(upper(trim(event_type, ' ')), ''), 'NÃO INFORMADO') AS kind,
        coalesce(nullif(upper(trim(severity, ' ')), ''), 'NÃO INFORMADO') AS level,
        upper(trim(status, ' ')) = 'CLOSED' AS is_closed,
        moment,
        _ingestion_timestamp AS loaded_at
    FROM support_tickets
    LEFT JOIN time_readings ON text = created_at
), tickets AS (
    SELECT
        first(kind ORDER BY loaded_at DESC, kind DESC) AS occurrence_type,
        first(level ORDER BY loaded_at DESC, kind DESC, level DESC) AS severity,
        min(moment) AS opened_at,
        min(loaded_at) FILTER (is_closed) AS closed_at
    FROM states
    WHERE ticket_id IS NOT NULL
    GROUP BY ticket_id
)
SELECT
    occurrence_type,
    severity,
    count(*) AS ticket_count,
    count(*) FILTER (closed_at IS NULL) AS open_tickets,
    min(opened_at) FILTER (closed_at IS NULL) AS oldest_open_since,
    avg(days) FILTER (days >= 0) AS avg_days_to_close,
    (max(days) FILTER (days >= 0))::INTEGER AS max_days_to_close
FROM (SELECT *, closed_at::DATE - opened_at::DATE AS days FROM tickets)
GROUP BY ALL
