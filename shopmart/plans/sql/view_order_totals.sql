-- The orders worth more than 100.
SELECT order_id, customer_id, status, sum(quantity * l.unit_price)::DECIMAL(22, 2) AS total
FROM shop_order_items l JOIN shop_orders USING (order_id)
GROUP BY ALL
HAVING total > 100
