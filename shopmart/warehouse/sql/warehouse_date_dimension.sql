-- One calendar row per date with a sale.
WITH sales AS (
    SELECT order_item_id, order_id, strftime(ordered_at, '%Y%m%d')::INT AS date_key,
           customer_id AS customer_key, product_id AS product_key, category_id AS category_key,
           quantity, l.unit_price, (quantity * l.unit_price)::DECIMAL(12, 2) AS revenue,
           ordered_at, country, k.name AS category_name
    FROM shop_order_items l
    JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
    JOIN shop_products USING (product_id) JOIN shop_categories k USING (category_id)
    WHERE status <> 'cancelled'
)
SELECT DISTINCT date_key, ordered_at::DATE AS full_date, year(ordered_at)::SMALLINT AS year,
       quarter(ordered_at)::TINYINT AS quarter, month(ordered_at)::TINYINT AS month,
       monthname(ordered_at) AS month_name, day(ordered_at)::TINYINT AS day,
       dayname(ordered_at) AS day_of_week, isodow(ordered_at) > 5 AS is_weekend
FROM sales
