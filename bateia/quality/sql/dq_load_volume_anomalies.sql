WITH loads AS (
    SELECT source_table, _ingestion_timestamp::DATE AS load_date, count(*) AS loaded
    FROM (
        SELECT 'erp_order_items' AS source_table, _ingestion_timestamp FROM erp_order_items
        UNION ALL SELECT 'erp_order_headers', _ingestion_timestamp FROM erp_order_headers
        UNION ALL SELECT 'deliveries', _ingestion_timestamp FROM deliveries
        UNION ALL SELECT 'support_tickets', _ingestion_timestamp FROM support_tickets
    )
    GROUP BY ALL
), days AS (
    SELECT source_table, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loads
    GROUP BY source_table
)
SELECT
    *,
    CASE
        WHEN row_count = 0 THEN 'MISSING'
        WHEN baseline IS NULL THEN 'WARMUP'
        WHEN row_count < baseline / 2 THEN 'LOW'
        WHEN row_count > baseline * 2 THEN 'HIGH'
        ELSE 'OK'
    END AS status
FROM (
    SELECT
        source_table,
        load_date,
        coalesce(loaded, 0) AS row_count,
        if(count(*) OVER last_week = 7, avg(coalesce(loaded, 0)) OVER last_week, NULL) AS baseline
    FROM days
    LEFT JOIN loads USING (source_table, load_date)
    WINDOW last_week AS (PARTITION BY source_table ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
