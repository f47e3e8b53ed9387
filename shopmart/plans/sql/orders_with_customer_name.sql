-- Each order with its customer's full name.
SELECT order_id, first_name || ' ' || last_name AS full_name, status
FROM shop_orders JOIN shop_customers USING (customer_id)
