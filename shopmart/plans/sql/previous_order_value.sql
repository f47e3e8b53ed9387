-- Each order's total against the customer's previous total.
WITH totals AS (
    SELECT order_id, customer_id, ordered_at, sum(quantity * l.unit_price)::DECIMAL(22, 2) AS total
    FROM shop_orders JOIN shop_order_items l USING (order_id)
    GROUP BY ALL
)
SELECT *, lag(total) OVER w AS previous_total,
       (total - lag(total) OVER w)::DECIMAL(22, 2) AS difference
FROM totals
WINDOW w AS (PARTITION BY customer_id ORDER BY ordered_at, order_id)
