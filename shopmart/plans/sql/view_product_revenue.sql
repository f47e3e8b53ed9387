-- The products that brought in more than 200.
SELECT product_id, name, sum(quantity * l.unit_price)::DECIMAL(22, 2) AS revenue
FROM shop_order_items l JOIN shop_products USING (product_id)
GROUP BY ALL
HAVING revenue > 200
