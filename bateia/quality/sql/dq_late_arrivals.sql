WITH loads (source_table, id, detail, loaded_at, happened_at) AS (
    SELECT 'erp_order_headers', order_id, '', header_rows.loaded_at, latest_headers.order_date
    FROM header_rows LEFT JOIN latest_headers USING (order_id)
    UNION ALL
    SELECT
        'erp_order_items', order_id, to_json((product_id, quantity, unit_price, total_item_value, status_item))::VARCHAR,
        raw._ingestion_timestamp, order_date
    FROM item_rows LEFT JOIN latest_headers USING (order_id)
    UNION ALL
    SELECT 'product_dump', product_code, last_api_update::VARCHAR, loaded_at, last_api_update FROM product_versions
    UNION ALL
    SELECT 'support_tickets', upper(trim(ticket_id, ' ')), '', _ingestion_timestamp, moment
    FROM support_tickets LEFT JOIN time_readings ON text = created_at
    UNION ALL
    SELECT 'deliveries', delivery_id, '', loaded_at, greatest(dispatched_at, delivered_at) FROM notice_rows
), first_loads AS (
    SELECT *, loaded_at::DATE - happened_at::DATE AS days
    FROM loads
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_table, id, detail, if(id IS NULL, (loaded_at, happened_at), NULL)
        ORDER BY loaded_at, happened_at NULLS FIRST
    )
)
SELECT
    source_table,
    date_trunc('month', loaded_at)::DATE AS load_month,
    count(*) AS record_count,
    count(*) FILTER (days IS NULL) AS undated_records,
    count(*) FILTER (days < 0) AS future_records,
    count(*) FILTER (days > 7) AS late_records,
    (quantile_disc(days, 0.5) FILTER (days >= 0))::INTEGER AS median_days,
    (quantile_disc(days, 0.95) FILTER (days >= 0))::INTEGER AS p95_days,
    (quantile_disc(days, 0.99) FILTER (days >= 0))::INTEGER AS p99_days
FROM first_loads
GROUP BY ALL
