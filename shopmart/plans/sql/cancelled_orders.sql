-- All cancelled orders.
SELECT order_id, customer_id, status, ordered_at FROM shop_orders WHERE status = 'cancelled'
