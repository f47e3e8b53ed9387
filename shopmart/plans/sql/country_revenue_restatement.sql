-- Revenue by the buyer's country at order time and their latest country.
WITH new_orders AS (
    SELECT * FROM shop_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, status, ordered_at FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
        AND op <> 'delete'
),
new_order_items AS (
    SELECT * FROM shop_order_items ANTI JOIN order_item_changes USING (order_item_id)
    UNION ALL
    SELECT order_item_id, order_id, product_id, quantity, unit_price FROM order_item_changes
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY change_id DESC) = 1
        AND op <> 'delete'
),
moves AS (
    SELECT customer_id, timezone('UTC', changed_at) AS moved_at, country
    FROM customer_changes
    WHERE op <> 'delete'
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
),
last_moves AS (
    SELECT * FROM moves QUALIFY moved_at = max(moved_at) OVER (PARTITION BY customer_id)
)
SELECT if(m.moved_at IS NULL, c.country, m.country) AS country_then,
       if(n.moved_at IS NULL, c.country, n.country) AS country_now,
       count(*) AS line_count, sum(quantity * l.unit_price)::DECIMAL(22, 2) AS revenue
FROM new_orders o
ASOF LEFT JOIN moves m ON m.customer_id = o.customer_id AND m.moved_at <= o.ordered_at
LEFT JOIN last_moves n ON n.customer_id = o.customer_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
JOIN new_order_items l ON l.order_id = o.order_id
WHERE status <> 'cancelled'
GROUP BY ALL
