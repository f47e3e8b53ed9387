-- Revenue per month, without cancelled orders.
SELECT strftime(ordered_at, '%Y-%m') AS month,
       sum(quantity * l.unit_price)::DECIMAL(22, 2) AS revenue
FROM shop_order_items l JOIN shop_orders USING (order_id)
WHERE status <> 'cancelled'
GROUP BY ALL
