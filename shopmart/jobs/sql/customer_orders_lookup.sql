-- The orders of customer 1.
SELECT order_id, customer_id, status FROM shop_orders WHERE customer_id = 1
