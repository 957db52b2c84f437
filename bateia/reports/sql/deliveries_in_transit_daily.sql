SELECT
    carrier_name,
    date_key,
    count(*) AS in_transit,
    count(*) FILTER (date_key - dispatched_at::DATE > 3) AS overdue,
    sum(net_revenue)::DECIMAL(28, 2) AS value_in_transit
FROM order_summary
JOIN gold_dim_calendar ON date_key >= dispatched_at::DATE AND date_key < coalesce(delivered_at::DATE, 'infinity')
WHERE date_key <= (SELECT max(dispatched_at) FROM order_summary)
GROUP BY ALL
