-- All buying customers by spend, with the three ways of numbering ties.
WITH spend AS (
    SELECT customer_id, first_name, last_name,
           sum(quantity * l.unit_price)::DECIMAL(22, 2) AS total_spent
    FROM shop_order_items l
    JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
    WHERE status <> 'cancelled'
    GROUP BY ALL
)
SELECT *, rank() OVER w AS spend_rank, dense_rank() OVER w AS spend_level,
       row_number() OVER (ORDER BY total_spent DESC, customer_id) AS position
FROM spend
WINDOW w AS (ORDER BY total_spent DESC)
ORDER BY total_spent DESC, customer_id
