-- The facts of a fresh load of the shop after all four feeds.
WITH new_customers AS (
    SELECT * FROM shop_customers ANTI JOIN customer_changes USING (customer_id)
    UNION ALL
    SELECT customer_id, first_name, last_name, email, country, signed_up_at FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) = 1
        AND op <> 'delete'
),
new_products AS (
    SELECT * FROM shop_products ANTI JOIN product_changes USING (product_id)
    UNION ALL
    SELECT product_id, category_id, sku, name, unit_price, created_at FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_id DESC) = 1
        AND op <> 'delete'
),
new_orders AS (
    SELECT * FROM shop_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, status, ordered_at FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
        AND op <> 'delete'
),
new_order_items AS (
    SELECT * FROM shop_order_items ANTI JOIN order_item_changes USING (order_item_id)
    UNION ALL
    SELECT order_item_id, order_id, product_id, quantity, unit_price FROM order_item_changes
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY change_id DESC) = 1
        AND op <> 'delete'
),
new_sales AS (
    SELECT order_item_id, order_id, strftime(ordered_at, '%Y%m%d')::INT AS date_key,
           customer_id AS customer_key, product_id AS product_key, category_id AS category_key,
           quantity, l.unit_price, (quantity * l.unit_price)::DECIMAL(12, 2) AS revenue,
           ordered_at, country, k.name AS category_name
    FROM new_order_items l
    JOIN new_orders USING (order_id) JOIN new_customers USING (customer_id)
    JOIN new_products USING (product_id) JOIN shop_categories k USING (category_id)
    WHERE status <> 'cancelled'
)
SELECT order_item_id, order_id, date_key, customer_key, product_key, quantity, unit_price, revenue
FROM new_sales
