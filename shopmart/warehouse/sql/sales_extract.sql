-- Every line that has its four parents, flattened.
SELECT order_item_id, order_id, quantity, l.unit_price, ordered_at, status,
       customer_id, first_name, last_name, email, country,
       product_id, sku, p.name AS product_name, p.unit_price AS current_price,
       k.name AS category_name
FROM shop_order_items l
JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
JOIN shop_products p USING (product_id) JOIN shop_categories k USING (category_id)
WHERE order_item_id > 0
