-- The five customers who spent most.
WITH spend AS (
    SELECT customer_id, first_name, last_name,
           sum(quantity * l.unit_price)::DECIMAL(22, 2) AS total_spent
    FROM shop_order_items l
    JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
    WHERE status <> 'cancelled'
    GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY total_spent DESC, customer_id))::INT AS position
FROM spend
ORDER BY total_spent DESC, customer_id
LIMIT 5
