-- The orders that have no line.
SELECT o.*
FROM shop_orders o LEFT JOIN shop_order_items l USING (order_id)
WHERE l.order_item_id IS NULL
