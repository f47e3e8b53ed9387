-- Revenue per product, cancelled orders included.
WITH totals AS (
    SELECT product_id, name, sum(quantity * l.unit_price)::DECIMAL(22, 2) AS revenue
    FROM shop_order_items l JOIN shop_products USING (product_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS position
FROM totals
ORDER BY revenue DESC, product_id
