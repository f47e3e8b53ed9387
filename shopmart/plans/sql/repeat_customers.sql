-- The customers with at least three orders.
SELECT *
FROM (SELECT customer_id, count(*) AS order_count FROM shop_orders GROUP BY ALL)
WHERE order_count >= 3
