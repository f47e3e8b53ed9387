-- The rows that go with the customers of Portugal.
WITH doomed AS (SELECT customer_id FROM shop_customers WHERE country = 'Portugal')
SELECT 'shop_customers' AS table_name, customer_id AS row_id, customer_id FROM doomed
UNION ALL
SELECT 'shop_orders', order_id, customer_id FROM doomed JOIN shop_orders USING (customer_id)
UNION ALL
SELECT 'shop_order_items', order_item_id, customer_id
FROM doomed JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
