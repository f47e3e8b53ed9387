-- Each order's total before and after the line feed.
WITH new_order_items AS (
    SELECT * FROM shop_order_items ANTI JOIN order_item_changes USING (order_item_id)
    UNION ALL
    SELECT order_item_id, order_id, product_id, quantity, unit_price FROM order_item_changes
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY change_id DESC) = 1
        AND op <> 'delete'
),
earlier AS (
    SELECT order_id, sum(quantity * unit_price) AS total FROM shop_order_items GROUP BY ALL
),
later AS (
    SELECT order_id, sum(quantity * unit_price) AS total, count(*) AS line_count
    FROM new_order_items
    GROUP BY ALL
)
SELECT order_id, coalesce(earlier.total, 0)::DECIMAL(22, 2) AS previous_total,
       coalesce(later.total, 0)::DECIMAL(22, 2) AS total_amount,
       coalesce(line_count, 0) AS line_count
FROM shop_orders LEFT JOIN earlier USING (order_id) LEFT JOIN later USING (order_id)
