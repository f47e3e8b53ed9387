-- The facts after a replay: keys from the first load that saw a sale, measures from the last.
WITH sales AS (
    SELECT order_item_id, order_id, strftime(ordered_at, '%Y%m%d')::INT AS date_key,
           customer_id AS customer_key, product_id AS product_key, category_id AS category_key,
           quantity, l.unit_price, (quantity * l.unit_price)::DECIMAL(12, 2) AS revenue,
           ordered_at, country, k.name AS category_name
    FROM shop_order_items l
    JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
    JOIN shop_products USING (product_id) JOIN shop_categories k USING (category_id)
    WHERE status <> 'cancelled'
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
new_customers AS (SELECT * FROM shop_customers),
new_products AS (SELECT * FROM shop_products),
new_sales AS (
    SELECT order_item_id, order_id, strftime(ordered_at, '%Y%m%d')::INT AS date_key,
           customer_id AS customer_key, product_id AS product_key, category_id AS category_key,
           quantity, l.unit_price, (quantity * l.unit_price)::DECIMAL(12, 2) AS revenue,
           ordered_at, country, k.name AS category_name
    FROM new_order_items l
    JOIN new_orders USING (order_id) JOIN new_customers USING (customer_id)
    JOIN new_products USING (product_id) JOIN shop_categories k USING (category_id)
    WHERE status <> 'cancelled'
),
loads AS (SELECT *, 1 AS run FROM sales UNION ALL SELECT *, 2 FROM new_sales)
SELECT row_number() OVER (ORDER BY min(run), order_item_id) AS sale_key, order_item_id,
       arg_min(order_id, run) AS order_id, arg_min(date_key, run) AS date_key,
       arg_min(customer_key, run) AS customer_key, arg_min(product_key, run) AS product_key,
       arg_max(quantity, run) AS quantity, arg_max(unit_price, run) AS unit_price,
       arg_max(revenue, run) AS revenue
FROM loads
GROUP BY order_item_id
