SELECT *, ((list_price::DECIMAL(20, 2) - unit_price) * quantity)::DECIMAL(38, 2) AS discount_value
FROM (
    SELECT
        order_id, order_date, product_id, quantity, unit_price,
        (
            SELECT first(price_reference ORDER BY last_api_update DESC, price_reference DESC)
            FROM refined_dim_products
            WHERE upper(product_code) = product_id AND currency = 'BRL' AND price_reference IS NOT NULL
                AND last_api_update::DATE <= order_date
        ) AS list_price
    FROM refined_fact_sales
)
