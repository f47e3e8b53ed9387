-- The orders after the customers of Portugal are gone.
SELECT order_id, if(country = 'Portugal', NULL, customer_id) AS customer_id, status, ordered_at
FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
