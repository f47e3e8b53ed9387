-- The values for which one column fails to determine another.
WITH pairs (dependent, determinant_id, value) AS (
    SELECT 'customer_id', checkout_id, customer_id::VARCHAR FROM staged_order_lines
    UNION ALL SELECT 'status', checkout_id, status FROM staged_order_lines
    UNION ALL SELECT 'ordered_at', checkout_id, ordered_at FROM staged_order_lines
    UNION ALL SELECT 'unit_price', product_id, unit_price::VARCHAR FROM shop_order_items
)
SELECT dependent, determinant_id, count(DISTINCT [value]) AS distinct_values, count(*) AS row_count
FROM pairs
GROUP BY ALL
HAVING distinct_values > 1
