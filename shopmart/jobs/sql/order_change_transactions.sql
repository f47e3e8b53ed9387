-- The status changes of the transactions that break no constraint.
WITH broken AS (
    SELECT txn_id FROM order_changes
    WHERE op <> 'delete'
      AND (customer_id NOT IN (SELECT customer_id FROM shop_customers)
           OR status NOT IN ('pending', 'paid', 'shipped', 'cancelled'))
),
changes AS (SELECT DISTINCT * FROM order_changes ANTI JOIN broken USING (txn_id)),
steps AS (
    SELECT change_id, txn_id, op, changed_at, order_id, c.status AS new_status,
           CASE WHEN lag(op) OVER sequence IS NULL THEN o.status
                WHEN lag(op) OVER sequence <> 'delete' THEN lag(c.status) OVER sequence
           END AS old_status
    FROM changes c LEFT JOIN shop_orders o USING (order_id)
    WINDOW sequence AS (PARTITION BY order_id ORDER BY change_id)
)
SELECT row_number() OVER (ORDER BY change_id) AS audit_id,
       change_id, txn_id, order_id, old_status, new_status, changed_at
FROM steps
WHERE op = 'update' AND old_status <> new_status
