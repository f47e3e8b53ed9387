-- The orders whose status differs after the whole feed.
WITH new_orders AS (
    SELECT * FROM shop_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, status, ordered_at FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
        AND op <> 'delete'
)
SELECT row_number() OVER (ORDER BY order_id) AS audit_id, order_id,
       o.status AS old_status, n.status AS new_status,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS changed_at
FROM shop_orders o JOIN new_orders n USING (order_id)
WHERE o.status <> n.status
