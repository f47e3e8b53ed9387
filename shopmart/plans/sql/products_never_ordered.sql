-- The products on no line.
SELECT product_id, sku, name FROM shop_products ANTI JOIN shop_order_items USING (product_id)
