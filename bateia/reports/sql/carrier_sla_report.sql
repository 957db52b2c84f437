SELECT
    carrier_name,
    shipping_mode,
    date_trunc('month', dispatched_at)::DATE AS dispatch_month,
    count(*) AS order_count,
    sum(shipping_cost)::DECIMAL(28, 2) AS freight_total,
    count(lead_days) AS measured_orders,
    count(*) FILTER (lead_days > 3) AS delayed_orders,
    avg((lead_days > 3)::INTEGER) AS delay_rate,
    avg(lead_days) AS avg_lead_days,
    list(lead_days ORDER BY lead_days)[(count(lead_days) + 1) // 2] AS median_lead_days,
    list(lead_days ORDER BY lead_days)[(count(lead_days) * 9 + 9) // 10] AS p90_lead_days
FROM (SELECT *, if(lead_time_days >= 0, lead_time_days, NULL) AS lead_days FROM order_summary)
WHERE dispatched_at IS NOT NULL
GROUP BY 1, 2, 3
