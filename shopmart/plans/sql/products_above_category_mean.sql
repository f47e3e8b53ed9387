-- The products priced above their category's unrounded mean.
SELECT product_id, category_id, name, unit_price
FROM shop_products
WINDOW w AS (PARTITION BY category_id)
QUALIFY unit_price * count(*) OVER w > sum(unit_price) OVER w
