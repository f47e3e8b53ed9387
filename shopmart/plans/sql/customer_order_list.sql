-- All customers with their orders, if any.
SELECT customer_id, first_name, last_name, order_id, status, ordered_at
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
