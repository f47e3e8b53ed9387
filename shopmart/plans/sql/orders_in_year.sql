-- All orders of 2026.
SELECT order_id, customer_id, status, ordered_at FROM shop_orders WHERE year(ordered_at) = 2026
