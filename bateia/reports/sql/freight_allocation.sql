WITH lines AS (
    SELECT
        order_id, product_id, shipping_cost,
        coalesce(sum(total_item_value) FILTER (total_item_value > 0), 0)::DECIMAL(28, 2) AS item_value
    FROM gold_fct_sales_master
    WHERE order_id IS NOT NULL
    GROUP BY ALL
), weighted AS (
    SELECT
        *,
        abs(shipping_cost::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
        if(sum(item_value) OVER (PARTITION BY order_id) > 0, (item_value * 100)::HUGEINT, 1) AS weight
    FROM lines
), shares AS (
    SELECT
        *,
        cents * weight // sum(weight) OVER (PARTITION BY order_id) AS rounded_down,
        cents * weight % sum(weight) OVER (PARTITION BY order_id) AS remainder
    FROM weighted
), ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, product_id NULLS FIRST)
            <= cents - sum(rounded_down) OVER (PARTITION BY order_id) AS gets_cent
    FROM shares
)
SELECT
    order_id, product_id, item_value,
    ((sign(shipping_cost) * (rounded_down + gets_cent::INTEGER))::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2)
        AS allocated_freight
FROM ranked
