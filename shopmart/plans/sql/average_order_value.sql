-- The mean value of the orders that have lines and are not cancelled.
SELECT count(DISTINCT order_id) AS order_count,
       sum(quantity * l.unit_price)::DECIMAL(22, 2) AS revenue,
       revenue::DOUBLE / order_count AS average_order_value
FROM shop_order_items l JOIN shop_orders USING (order_id)
WHERE status <> 'cancelled'
