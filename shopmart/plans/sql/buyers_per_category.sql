-- The number of different buyers of each category.
SELECT category_id, c.name AS category_name, count(DISTINCT customer_id) AS buyers
FROM shop_categories c
LEFT JOIN shop_products USING (category_id)
LEFT JOIN shop_order_items USING (product_id)
LEFT JOIN shop_orders USING (order_id)
GROUP BY ALL
