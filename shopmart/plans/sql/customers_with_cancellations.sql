-- The customers with a cancelled order.
SELECT c.*
FROM shop_customers c
SEMI JOIN shop_orders o ON o.customer_id = c.customer_id AND o.status = 'cancelled'
