WITH months AS (
    SELECT channel_name, year, month, coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue
    FROM analytics_master_view
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.*,
    (sum(m.net_revenue) OVER (PARTITION BY m.channel_name, m.year ORDER BY m.month))::DECIMAL(28, 2) AS ytd_revenue,
    (m.net_revenue - last_month.net_revenue) / last_month.net_revenue AS mom_growth,
    (m.net_revenue - last_year.net_revenue) / last_year.net_revenue AS yoy_growth
FROM months AS m
LEFT JOIN months AS last_month
    ON last_month.channel_name IS NOT DISTINCT FROM m.channel_name
    AND last_month.year * 12 + last_month.month + 1 = m.year * 12 + m.month
    AND last_month.net_revenue > 0
LEFT JOIN months AS last_year
    ON last_year.channel_name IS NOT DISTINCT FROM m.channel_name
    AND last_year.year + 1 = m.year AND last_year.month = m.month
    AND last_year.net_revenue > 0
