-- The facts and the watermark of one undisturbed load.
WITH sales AS (
    SELECT order_item_id, order_id, strftime(ordered_at, '%Y%m%d')::INT AS date_key,
           customer_id AS customer_key, product_id AS product_key, category_id AS category_key,
           quantity, l.unit_price, (quantity * l.unit_price)::DECIMAL(12, 2) AS revenue,
           ordered_at, country, k.name AS category_name
    FROM shop_order_items l
    JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
    JOIN shop_products USING (product_id) JOIN shop_categories k USING (category_id)
    WHERE status <> 'cancelled'
)
SELECT order_item_id, ordered_at::DATE AS full_date, country, category_name, revenue,
       (SELECT max(order_item_id) FROM shop_order_items
        JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
        JOIN shop_products USING (product_id) JOIN shop_categories USING (category_id))
           AS last_watermark
FROM sales
