SELECT
    ticket_id,
    order_id,
    coalesce(own, buyer) AS customer_id,
    CASE WHEN own IS NOT NULL THEN 'ticket' WHEN buyer IS NOT NULL THEN 'order' ELSE 'none' END AS customer_source,
    (own <> buyer) IS TRUE AS is_conflict
FROM (
    SELECT ticket_id, order_id, nullif(t.customer_id, '') AS own, nullif(h.customer_id, '') AS buyer
    FROM refined_fact_occurrences AS t
    LEFT JOIN latest_headers AS h USING (order_id)
)
