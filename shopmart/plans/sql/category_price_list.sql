-- Each category's products, cheapest first.
SELECT product_id, category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY unit_price, product_id) AS position,
       name, unit_price
FROM shop_products
ORDER BY category_id, unit_price, product_id
