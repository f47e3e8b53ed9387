-- Rows that name a parent that does not exist.
WITH named (table_name, row_id, column_name, missing_id) AS (
    SELECT 'shop_products', product_id, 'category_id', category_id FROM shop_products
    UNION SELECT 'staged_products', request_id, 'category_id', category_id FROM staged_products
    UNION SELECT 'shop_orders', order_id, 'customer_id', customer_id FROM shop_orders
    UNION SELECT 'shop_order_items', order_item_id, 'order_id', order_id FROM shop_order_items
    UNION SELECT 'shop_order_items', order_item_id, 'product_id', product_id FROM shop_order_items
    UNION SELECT 'staged_order_lines', request_id, 'customer_id', customer_id
          FROM staged_order_lines
    UNION SELECT 'staged_order_lines', request_id, 'product_id', product_id
          FROM staged_order_lines
),
parents (column_name, missing_id) AS (
    SELECT 'category_id', category_id FROM shop_categories
    UNION SELECT 'customer_id', customer_id FROM shop_customers
    UNION SELECT 'order_id', order_id FROM shop_orders
    UNION SELECT 'product_id', product_id FROM shop_products
)
SELECT * FROM named ANTI JOIN parents USING (column_name, missing_id) WHERE missing_id IS NOT NULL
