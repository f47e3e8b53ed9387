-- The orders that block deleting each customer of Portugal.
SELECT customer_id, count(order_id) AS blocking_orders, min(order_id) AS first_blocking_order,
       sum(count(order_id)) OVER () = 0 AS deleted
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
WHERE country = 'Portugal'
GROUP BY customer_id
