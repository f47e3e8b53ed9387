-- The most expensive product of each category.
SELECT category_id, c.name AS category_name, product_id, p.name AS product_name, unit_price
FROM shop_products p JOIN shop_categories c USING (category_id)
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY unit_price DESC, product_id) = 1
