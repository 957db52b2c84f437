-- The average price is rounded in whole cents, because DuckDB divides decimals as doubles.
WITH yearly AS (
    SELECT
        product_id, year(order_date) AS year, sum(net_revenue) AS total, sum(net_revenue) FILTER (NOT is_sale) AS other,
        sum(quantity) FILTER (is_sale) AS units, sum(net_revenue) FILTER (is_sale) AS revenue
    FROM (
        SELECT *, (is_cancelled = 0 AND quantity > 0 AND net_revenue IS NOT NULL) IS TRUE AS is_sale
        FROM gold_fct_sales_master
    )
    GROUP BY ALL
), compared AS (
    SELECT
        coalesce(a.product_id, b.product_id) AS product_id,
        a.total AS earlier_total,
        b.total AS later_total,
        coalesce(b.other, 0) - coalesce(a.other, 0) AS other,
        a.revenue AS earlier,
        b.revenue AS later,
        ((b.units - a.units) * sign(a.revenue) * ((abs(a.revenue * 200)::HUGEINT + a.units) // (2 * a.units)))
            ::DECIMAL(35, 0) * 0.01 AS volume
    FROM (SELECT * FROM yearly WHERE year = 2024) AS a
    FULL JOIN (SELECT * FROM yearly WHERE year = 2025) AS b ON a.product_id IS NOT DISTINCT FROM b.product_id
)
SELECT
    category,
    coalesce(sum(earlier_total), 0)::DECIMAL(28, 2) AS previous_revenue,
    coalesce(sum(volume), 0)::DECIMAL(38, 2) AS volume_effect,
    coalesce(sum(later - earlier - volume), 0)::DECIMAL(38, 2) AS price_effect,
    coalesce(sum(later) FILTER (earlier IS NULL), 0)::DECIMAL(28, 2) AS new_products,
    coalesce(-sum(earlier) FILTER (later IS NULL), 0)::DECIMAL(28, 2) AS dropped_products,
    sum(other)::DECIMAL(28, 2) AS returns_and_other,
    coalesce(sum(later_total), 0)::DECIMAL(28, 2) AS net_revenue
FROM compared
LEFT JOIN current_products USING (product_id)
GROUP BY category
