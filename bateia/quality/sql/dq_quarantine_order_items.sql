SELECT *
FROM (
    SELECT
        raw.order_id, raw.product_code, raw.quantity, raw.unit_price, raw.total_item, raw.item_status,
        raw._source_file AS source_file,
        concat_ws(
            ',',
            if(coalesce(item.order_id, '') = '', 'NO_ORDER_ID', NULL),
            if(item.order_id <> '' AND h.order_id IS NULL, 'NO_HEADER', NULL),
            if(coalesce(product_id, '') = '', 'NO_PRODUCT', NULL),
            if(raw.quantity IS NOT NULL AND item.quantity IS NULL, 'BAD_QUANTITY', NULL),
            if(raw.unit_price IS NOT NULL AND item.unit_price IS NULL, 'BAD_PRICE', NULL),
            if(raw.total_item IS NOT NULL AND total_item_value IS NULL, 'BAD_TOTAL', NULL)
        ) AS reasons
    FROM item_rows AS item
    LEFT JOIN latest_headers AS h ON h.order_id = item.order_id
)
WHERE reasons <> ''
