-- The customers ranked fifth or better by spend.
WITH spend AS (
    SELECT customer_id, first_name, last_name,
           sum(quantity * l.unit_price)::DECIMAL(22, 2) AS total_spent
    FROM shop_order_items l
    JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
    WHERE status <> 'cancelled'
    GROUP BY ALL
)
SELECT *, (rank() OVER (ORDER BY total_spent DESC))::INT AS spend_rank
FROM spend
QUALIFY spend_rank <= 5
ORDER BY spend_rank, customer_id
