-- The five newest orders.
SELECT (row_number() OVER (ORDER BY ordered_at DESC, order_id DESC))::INT AS position,
       order_id, customer_id, status, ordered_at
FROM shop_orders
ORDER BY 1
LIMIT 5
