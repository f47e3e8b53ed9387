-- The lines after their whole feed.
WITH new_order_items AS (
    SELECT * FROM shop_order_items ANTI JOIN order_item_changes USING (order_item_id)
    UNION ALL
    SELECT order_item_id, order_id, product_id, quantity, unit_price FROM order_item_changes
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY change_id DESC) = 1
        AND op <> 'delete'
)
SELECT * FROM new_order_items
