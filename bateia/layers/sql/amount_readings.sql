-- Every text that is read as an amount somewhere, with its value if it is a plain number.
SELECT text, try_cast(trim(text, ' ') AS DECIMAL(18, 2)) AS amount
FROM (
    SELECT total_item AS text FROM erp_order_items
    UNION SELECT replace(unit_price, ',', '.') FROM erp_order_items
    UNION SELECT cost FROM deliveries
    UNION SELECT pricing.list_price FROM product_dump
)
WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
