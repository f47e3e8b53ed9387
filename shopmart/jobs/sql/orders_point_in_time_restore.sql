-- The orders as they stood on 2026-11-27 at 10:00 UTC.
WITH happened AS (
    SELECT * FROM order_changes
    WHERE changed_at <= TIMESTAMPTZ '2026-11-27 10:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
)
SELECT * FROM shop_orders ANTI JOIN happened USING (order_id)
UNION ALL
SELECT order_id, customer_id, status, ordered_at FROM happened WHERE op <> 'delete'
