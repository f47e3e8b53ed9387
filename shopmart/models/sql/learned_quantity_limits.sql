-- Each inserted line against the 99th percentile of its category's past quantities.
WITH placed AS (
    SELECT category_id, quantity, count(*) OVER (PARTITION BY category_id) AS lines,
           row_number() OVER (PARTITION BY category_id ORDER BY quantity) AS place
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE status <> 'cancelled'
),
limits AS (
    SELECT category_id, least(quantity, 100) AS learned
    FROM placed
    WHERE lines >= 100 AND place = (99 * lines + 99) // 100
)
SELECT DISTINCT change_id, order_item_id, category_id, quantity,
       coalesce(learned, 100) AS quantity_limit, quantity > quantity_limit AS flagged
FROM order_item_changes
LEFT JOIN shop_products USING (product_id)
LEFT JOIN limits USING (category_id)
WHERE op = 'insert'
