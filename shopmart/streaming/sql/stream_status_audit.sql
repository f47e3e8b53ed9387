-- Every update that changes an existing order's status.
WITH changes AS (SELECT DISTINCT * FROM order_changes),
steps AS (
    SELECT change_id, txn_id, op, changed_at, order_id, c.status AS new_status,
           CASE WHEN lag(op) OVER sequence IS NULL THEN o.status
                WHEN lag(op) OVER sequence <> 'delete' THEN lag(c.status) OVER sequence
           END AS old_status
    FROM changes c LEFT JOIN shop_orders o USING (order_id)
    WINDOW sequence AS (PARTITION BY order_id ORDER BY change_id)
)
SELECT change_id, order_id, old_status, new_status, changed_at
FROM steps
WHERE op = 'update' AND old_status <> new_status
