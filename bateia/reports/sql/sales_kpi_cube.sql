-- The mean ticket is rounded in whole cents, because DuckDB divides decimals as doubles.
SELECT
    * EXCLUDE (cents, tickets),
    ((sign(cents) * ((2 * abs(cents) + tickets) // (2 * tickets)))::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS avg_ticket
FROM (
    SELECT
        grouping(year, channel_name, region_name, category)::INTEGER AS total_level,
        year, channel_name, region_name, category,
        count(*) AS item_count,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(quantity), 0)::BIGINT AS quantity,
        coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue,
        avg(is_cancelled) AS cancel_rate,
        avg(is_delayed) AS delay_rate,
        (sum(ticket_avg_item) * 100)::HUGEINT AS cents,
        count(ticket_avg_item) AS tickets
    FROM analytics_master_view
    GROUP BY CUBE (year, channel_name, region_name, category)
)
WHERE item_count > 0
