-- Negative product prices and quantities that are not positive.
WITH numbers (table_name, row_id, rule, value) AS (
    SELECT 'shop_products', product_id, 'price', unit_price FROM shop_products
    UNION
    SELECT 'shop_order_items', order_item_id, 'quantity', quantity FROM shop_order_items
    UNION
    SELECT 'staged_products', request_id, 'price', try_cast(unit_price AS DECIMAL(10, 2))
    FROM staged_products WHERE regexp_full_match(unit_price, '-?[0-9]{1,8}(\.[0-9]{1,2})?')
    UNION
    SELECT 'staged_order_lines', request_id, 'quantity', try_cast(quantity AS INT)
    FROM staged_order_lines WHERE regexp_full_match(quantity, '-?[0-9]{1,8}')
)
SELECT table_name, row_id, rule, value::DECIMAL(10, 2) AS value
FROM numbers
WHERE value < 0 OR (rule = 'quantity' AND value = 0)
