-- The header that counts for each order. Descending order puts nulls last.
SELECT * EXCLUDE (loaded_at, source_file)
FROM header_rows
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY loaded_at DESC, order_date DESC, customer_id DESC, seller_id DESC
)
