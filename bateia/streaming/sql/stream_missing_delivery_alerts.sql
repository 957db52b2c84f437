SELECT order_id, first_seen_at, first_seen_at + INTERVAL 240 HOUR AS deadline, first_notice_at
FROM (
    SELECT upper(trim(order_id, ' ')) AS order_id, min(_ingestion_timestamp) AS first_seen_at
    FROM erp_order_headers
    GROUP BY 1
)
LEFT JOIN (
    SELECT upper(trim(order_ref, ' ')) AS order_id, min(_ingestion_timestamp) AS first_notice_at
    FROM deliveries
    GROUP BY 1
) USING (order_id)
WHERE order_id IS NOT NULL
    AND (first_notice_at IS NULL OR first_notice_at > deadline)
    AND deadline < greatest(
        (SELECT max(_ingestion_timestamp) FROM erp_order_headers), (SELECT max(_ingestion_timestamp) FROM deliveries)
    )
