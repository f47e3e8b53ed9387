-- The products of category 1 that are priced over 30.
SELECT product_id, name, unit_price FROM shop_products WHERE category_id = 1 AND unit_price > 30
