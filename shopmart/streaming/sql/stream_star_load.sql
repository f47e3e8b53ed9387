-- One fact per sale. The keys are those of lines that arrive in id order.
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
SELECT row_number() OVER (ORDER BY order_item_id) AS sale_key,
       order_item_id, order_id, date_key, customer_key, product_key, quantity, unit_price, revenue
FROM sales
