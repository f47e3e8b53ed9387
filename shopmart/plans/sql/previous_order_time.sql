-- Each order with the time of the customer's order before it.
SELECT order_id, customer_id, ordered_at,
       lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id)
           AS previous_order_at
FROM shop_orders
