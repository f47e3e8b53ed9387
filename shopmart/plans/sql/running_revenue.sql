-- Daily revenue and its running total, without cancelled orders.
WITH days AS (
    SELECT ordered_at::DATE AS day, sum(quantity * l.unit_price)::DECIMAL(22, 2) AS daily_revenue
    FROM shop_order_items l JOIN shop_orders USING (order_id)
    WHERE status <> 'cancelled'
    GROUP BY ALL
)
SELECT *, (sum(daily_revenue) OVER (ORDER BY day))::DECIMAL(22, 2) AS running_total
FROM days
ORDER BY day
