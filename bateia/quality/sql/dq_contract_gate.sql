SELECT
    *,
    failed_rows * 20 <= checked_rows AS rule_passed,
    bool_and(failed_rows * 20 <= checked_rows) OVER (PARTITION BY table_name) AS table_promoted
FROM (
    SELECT 'date_present' AS rule_name, 'refined_fact_sales' AS table_name, count(*) AS checked_rows,
        count(*) FILTER (order_date IS NULL) AS failed_rows
    FROM refined_fact_sales
    UNION ALL
    SELECT 'quantity_positive', 'refined_fact_sales', count(*), count(*) FILTER (quantity IS NULL OR quantity <= 0)
    FROM refined_fact_sales
    UNION ALL
    SELECT 'total_consistent', 'refined_fact_sales', count(*),
        count(*) FILTER (abs(quantity * unit_price::DECIMAL(28, 2) - total_item_value) > 0.01)
    FROM refined_fact_sales
    UNION ALL
    SELECT 'seller_known', 'refined_fact_sales', count(*),
        count(*) FILTER ((seller_id IN (SELECT seller_id FROM refined_dim_sellers)) IS NOT TRUE)
    FROM refined_fact_sales
    UNION ALL
    SELECT 'order_unique', 'refined_fact_logistics', count(*), count(*) FILTER (notices > 1)
    FROM (SELECT count(order_id) OVER (PARTITION BY order_id) AS notices FROM refined_fact_logistics)
    UNION ALL
    SELECT 'severity_known', 'refined_fact_occurrences', count(*),
        count(*) FILTER ((severity IN ('LOW', 'MEDIUM', 'HIGH')) IS NOT TRUE)
    FROM refined_fact_occurrences
)
