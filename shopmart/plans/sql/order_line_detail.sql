-- Each line with its product's name and the price paid.
SELECT order_item_id, order_id, p.name AS product_name, quantity, l.unit_price
FROM shop_order_items l JOIN shop_orders USING (order_id) JOIN shop_products p USING (product_id)
