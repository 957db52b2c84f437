-- Each size extends the frequent sets of the size before by one greater product of the same order.
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) / count(DISTINCT order_id) OVER () AS expected
    FROM (
        SELECT DISTINCT order_id, product_id
        FROM refined_fact_sales
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND status_item <> 'CANCELADO'
    )
), twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS members, a.expected * b.expected AS expected
    FROM lines AS a JOIN lines AS b USING (order_id)
    WHERE b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 10
), threes AS (
    SELECT order_id, a.members || [b.product_id] AS members, a.expected * b.expected AS expected
    FROM twos AS a JOIN lines AS b USING (order_id)
    WHERE b.product_id > a.members[-1]
    QUALIFY count(*) OVER (PARTITION BY a.members, b.product_id) >= 10
), fours AS (
    SELECT order_id, a.members || [b.product_id] AS members, a.expected * b.expected AS expected
    FROM threes AS a JOIN lines AS b USING (order_id)
    WHERE b.product_id > a.members[-1]
    QUALIFY count(*) OVER (PARTITION BY a.members, b.product_id) >= 10
)
SELECT
    array_to_string(members, ',') AS products,
    len(members)::INTEGER AS bundle_size,
    count(*) AS order_count,
    count(*) / (SELECT count(DISTINCT order_id) FROM lines) / max(expected) AS lift
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
