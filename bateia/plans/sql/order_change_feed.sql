WITH early_headers AS (
    SELECT * FROM header_rows
    WHERE loaded_at < '2025-12-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY loaded_at DESC, order_date DESC, customer_id DESC, seller_id DESC
    )
), early_notices AS (
    SELECT * FROM notice_rows
    WHERE loaded_at < '2025-12-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY delivered_at DESC, dispatched_at DESC, delivery_id DESC, shipping_cost DESC,
            carrier_name DESC, shipping_mode DESC
    )
), early_totals AS (
    SELECT
        order_id,
        count(*) AS item_count,
        coalesce(sum(total_item_value), 0) AS gross_value,
        coalesce(sum(net_revenue), 0) AS net_revenue,
        min(is_cancelled) AS is_cancelled
    FROM sold_items
    WHERE loaded_at < '2025-12-01'
    GROUP BY order_id
), early_orders AS (
    SELECT
        early_totals.*, order_date, customer_id, seller_id, dispatched_at, delivered_at,
        if(shipping_mode <> '', shipping_mode, 'NÃO INFORMADO') AS shipping_mode,
        if(carrier_name <> '', carrier_name, 'NÃO INFORMADO') AS carrier_name,
        coalesce(shipping_cost, 0) AS shipping_cost,
        delivered_at::DATE - dispatched_at::DATE AS lead_time_days
    FROM early_totals
    LEFT JOIN early_headers USING (order_id)
    LEFT JOIN early_notices USING (order_id)
), compared AS (
    SELECT new.*, old.order_id IS NULL AS is_new, concat_ws(
        ',',
        if(old.order_date IS DISTINCT FROM new.order_date, 'order_date', NULL),
        if(old.customer_id IS DISTINCT FROM new.customer_id, 'customer_id', NULL),
        if(old.seller_id IS DISTINCT FROM new.seller_id, 'seller_id', NULL),
        if(old.shipping_mode <> new.shipping_mode, 'shipping_mode', NULL),
        if(old.carrier_name <> new.carrier_name, 'carrier_name', NULL),
        if(old.shipping_cost <> new.shipping_cost, 'shipping_cost', NULL),
        if(old.dispatched_at IS DISTINCT FROM new.dispatched_at, 'dispatched_at', NULL),
        if(old.delivered_at IS DISTINCT FROM new.delivered_at, 'delivered_at', NULL),
        if(old.lead_time_days IS DISTINCT FROM new.lead_time_days, 'lead_time_days', NULL),
        if(old.item_count <> new.item_count, 'item_count', NULL),
        if(old.gross_value <> new.gross_value, 'gross_value', NULL),
        if(old.net_revenue <> new.net_revenue, 'net_revenue', NULL),
        if(old.is_cancelled <> new.is_cancelled, 'is_cancelled', NULL),
        if(if(old.lead_time_days > 3, 1, 0) <> new.is_delayed, 'is_delayed', NULL)
    ) AS differing
    FROM order_summary AS new
    LEFT JOIN early_orders AS old ON old.order_id = new.order_id
)
SELECT
    order_id,
    if(is_new, 'inserted', 'updated') AS change,
    if(is_new, NULL, differing) AS changed_columns,
    * EXCLUDE (order_id, is_new, differing)
FROM compared
WHERE is_new OR differing <> ''
