-- What each of four runs does as the shop grows.
WITH sales AS (
    SELECT order_item_id, order_id, strftime(ordered_at, '%Y%m%d')::INT AS date_key,
           customer_id AS customer_key, product_id AS product_key, category_id AS category_key,
           quantity, l.unit_price, (quantity * l.unit_price)::DECIMAL(12, 2) AS revenue,
           ordered_at, country, k.name AS category_name
    FROM shop_order_items l
    JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
    JOIN shop_products USING (product_id) JOIN shop_categories k USING (category_id)
    WHERE status <> 'cancelled'
),
ordered AS (SELECT * FROM shop_order_items JOIN shop_orders USING (order_id)),
extracted AS (
    SELECT order_item_id, CASE
        WHEN order_item_id >= (SELECT min(order_item_id) FROM ordered
                               WHERE ordered_at >= '2026-09-01') THEN 3
        WHEN order_item_id >= (SELECT min(order_item_id) FROM ordered
                               WHERE ordered_at >= '2026-01-01') THEN 2
        ELSE 1 END AS run_no
    FROM ordered
    JOIN shop_customers USING (customer_id)
    JOIN shop_products USING (product_id)
    JOIN shop_categories USING (category_id)
),
runs AS (
    SELECT run_no, count(order_item_id) AS extracted_lines, count(revenue) AS fact_rows,
           count(DISTINCT customer_key) AS customer_rows,
           count(DISTINCT product_key) AS product_rows, count(DISTINCT date_key) AS date_rows,
           max(order_item_id) AS highest, sum(revenue) AS revenue
    FROM (VALUES (1), (2), (3), (4)) numbers (run_no)
    LEFT JOIN extracted USING (run_no)
    LEFT JOIN sales USING (order_item_id)
    GROUP BY run_no
)
SELECT run_no, coalesce(max(highest) OVER earlier, 0) AS watermark_before,
       extracted_lines, fact_rows, customer_rows, product_rows, date_rows,
       coalesce(max(highest) OVER so_far, 0) AS watermark_after,
       (sum(fact_rows) OVER so_far)::BIGINT AS stored_facts,
       coalesce(sum(revenue) OVER so_far, 0)::DECIMAL(22, 2) AS stored_revenue
FROM runs
WINDOW so_far AS (ORDER BY run_no),
       earlier AS (ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
