-- Each staged line's price when it was received, and its price now.
WITH prices AS (
    SELECT product_id, changed_at, if(op = 'delete', NULL, unit_price) AS price
    FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
),
last_prices AS (
    SELECT * FROM prices QUALIFY changed_at = max(changed_at) OVER (PARTITION BY product_id)
)
SELECT request_id, l.product_id,
       if(t.changed_at IS NULL, p.unit_price, t.price) AS unit_price,
       if(n.changed_at IS NULL, p.unit_price, n.price) AS current_price
FROM (SELECT DISTINCT * FROM staged_order_lines) l
ASOF LEFT JOIN prices t ON t.product_id = l.product_id AND t.changed_at <= l.received_at
LEFT JOIN last_prices n ON n.product_id = l.product_id
LEFT JOIN shop_products p ON p.product_id = l.product_id
