-- Every order item typed, beside the raw row it came from.
SELECT
    upper(trim(order_id, ' ')) AS order_id,
    upper(trim(product_code, ' ')) AS product_id,
    if(regexp_full_match(quantity, ' *[+-]?[0-9]+ *'), try_cast(quantity AS INTEGER), NULL) AS quantity,
    price.amount AS unit_price,
    total.amount AS total_item_value,
    coalesce(upper(trim(item_status, ' ')), 'NÃO INFORMADO') AS status_item,
    item AS raw
FROM erp_order_items AS item
LEFT JOIN amount_readings AS price ON price.text = replace(item.unit_price, ',', '.')
LEFT JOIN amount_readings AS total ON total.text = item.total_item
