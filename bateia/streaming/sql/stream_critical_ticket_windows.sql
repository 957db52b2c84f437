SELECT
    window_start,
    window_start + INTERVAL 7 DAY AS window_end,
    occurrence_type,
    count(DISTINCT ticket_id) AS ticket_count,
    count(DISTINCT ticket_id) FILTER (is_critical = 1) AS critical_count
FROM (
    SELECT *, (created_at::DATE - unnest(range(7))::INTEGER)::TIMESTAMP AS window_start
    FROM gold_fct_customer_experience
    WHERE ticket_id IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY window_start, occurrence_type
