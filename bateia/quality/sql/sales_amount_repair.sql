WITH repairs AS (
    SELECT text, try_cast(plain AS DECIMAL(18, 2)) AS amount
    FROM (
        SELECT
            text,
            regexp_replace(replace(text, ' ', ''), '^[Rr]\$', '') AS bare,
            if(contains(bare, ','), replace(replace(bare, '.', ''), ',', '.'), bare) AS plain
        FROM (SELECT unit_price AS text FROM erp_order_items UNION SELECT total_item FROM erp_order_items)
    )
    WHERE regexp_full_match(plain, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT
    order_id,
    product_id,
    raw.unit_price AS raw_unit_price,
    raw.total_item AS raw_total_item,
    coalesce(item.unit_price, price.amount) AS unit_price,
    coalesce(item.total_item_value, total.amount) AS total_item_value,
    item.unit_price IS NULL AND price.amount IS NOT NULL AS price_recovered,
    item.total_item_value IS NULL AND total.amount IS NOT NULL AS total_recovered
FROM item_rows AS item
LEFT JOIN repairs AS price ON price.text = raw.unit_price
LEFT JOIN repairs AS total ON total.text = raw.total_item
WHERE price_recovered OR total_recovered
