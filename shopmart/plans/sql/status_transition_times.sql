-- How often orders move between two statuses, and after how long.
WITH changes AS (SELECT DISTINCT * FROM order_changes),
steps AS (
    SELECT change_id, txn_id, op, changed_at, order_id, c.status AS new_status,
           CASE WHEN lag(op) OVER sequence IS NULL THEN o.status
                WHEN lag(op) OVER sequence <> 'delete' THEN lag(c.status) OVER sequence
           END AS old_status
    FROM changes c LEFT JOIN shop_orders o USING (order_id)
    WINDOW sequence AS (PARTITION BY order_id ORDER BY change_id)
),
waits AS (
    SELECT *, (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER w)) / 1e6 AS wait
    FROM steps
    WHERE op <> 'delete' AND old_status IS DISTINCT FROM new_status
    WINDOW w AS (PARTITION BY order_id ORDER BY change_id)
)
SELECT old_status, new_status, count(*) AS transitions, count(wait) AS timed,
       avg(wait) AS mean_seconds, max(wait) AS max_seconds
FROM waits
WHERE op = 'update' AND old_status IS NOT NULL
GROUP BY ALL
