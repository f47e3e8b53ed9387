-- Revenue per month and category name, which the category dimension must not alter.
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
SELECT year(ordered_at)::SMALLINT AS year, monthname(ordered_at) AS month_name, category_name,
       sum(revenue)::DECIMAL(22, 2) AS revenue
FROM sales
GROUP BY 1, 2, 3
ORDER BY 1, min(month(ordered_at)), 4 DESC, 3
