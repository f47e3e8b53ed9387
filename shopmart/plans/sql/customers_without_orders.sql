-- The customers on no order.
SELECT customer_id, first_name
FROM shop_customers
WHERE customer_id NOT IN (SELECT customer_id FROM shop_orders)
