-- Revenue per category name, cancelled orders included.
SELECT c.name AS category_name, sum(quantity * l.unit_price)::DECIMAL(22, 2) AS revenue
FROM shop_categories c
JOIN shop_products USING (category_id)
JOIN shop_order_items l USING (product_id)
GROUP BY ALL
ORDER BY 2 DESC, 1
