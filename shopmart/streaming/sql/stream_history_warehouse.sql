-- The sales after all four feeds, each with the versions in force when it was ordered.
WITH new_customers AS (
    SELECT * FROM shop_customers ANTI JOIN customer_changes USING (customer_id)
    UNION ALL
    SELECT customer_id, first_name, last_name, email, country, signed_up_at FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) = 1
        AND op <> 'delete'
),
new_products AS (
    SELECT * FROM shop_products ANTI JOIN product_changes USING (product_id)
    UNION ALL
    SELECT product_id, category_id, sku, name, unit_price, created_at FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_id DESC) = 1
        AND op <> 'delete'
),
new_orders AS (
    SELECT * FROM shop_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, status, ordered_at FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
        AND op <> 'delete'
),
new_order_items AS (
    SELECT * FROM shop_order_items ANTI JOIN order_item_changes USING (order_item_id)
    UNION ALL
    SELECT order_item_id, order_id, product_id, quantity, unit_price FROM order_item_changes
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY change_id DESC) = 1
        AND op <> 'delete'
),
new_sales AS (
    SELECT order_item_id, order_id, strftime(ordered_at, '%Y%m%d')::INT AS date_key,
           customer_id AS customer_key, product_id AS product_key, category_id AS category_key,
           quantity, l.unit_price, (quantity * l.unit_price)::DECIMAL(12, 2) AS revenue,
           ordered_at, country, k.name AS category_name
    FROM new_order_items l
    JOIN new_orders USING (order_id) JOIN new_customers USING (customer_id)
    JOIN new_products USING (product_id) JOIN shop_categories k USING (category_id)
    WHERE status <> 'cancelled'
),
customer_states AS (
    SELECT customer_id, NULL::TIMESTAMPTZ AS valid_from,
           struct_pack(first_name, last_name, email, country) AS state
    FROM shop_customers
    UNION ALL
    SELECT customer_id, changed_at,
           if(op = 'delete', NULL, struct_pack(first_name, last_name, email, country))
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
),
customer_periods AS (
    SELECT * FROM customer_states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
),
customer_history AS (
    SELECT customer_id, (count(state) OVER by_customer)::INT AS version_no,
           state.first_name, state.last_name, state.email, state.country,
           valid_from, lead(valid_from) OVER by_customer AS valid_to,
           valid_to IS NULL AS is_current
    FROM customer_periods
    WINDOW by_customer AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY state IS NOT NULL
),
product_states AS (
    SELECT product_id, NULL::TIMESTAMPTZ AS valid_from,
           struct_pack(category_id, sku, name, unit_price) AS state
    FROM shop_products
    UNION ALL
    SELECT product_id, changed_at,
           if(op = 'delete', NULL, struct_pack(category_id, sku, name, unit_price))
    FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
),
product_periods AS (
    SELECT * FROM product_states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
),
product_history AS (
    SELECT product_id, (count(state) OVER by_product)::INT AS version_no,
           state.category_id, state.sku, state.name, state.unit_price,
           valid_from, lead(valid_from) OVER by_product AS valid_to,
           valid_to IS NULL AS is_current
    FROM product_periods
    WINDOW by_product AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
    QUALIFY state IS NOT NULL
),
timed AS (SELECT *, timezone('UTC', ordered_at) AS moment FROM new_sales)
SELECT order_item_id, order_id, ordered_at::DATE AS full_date,
       customer_key, c.version_no AS customer_version, c.country,
       product_key, p.version_no AS product_version, p.name AS product_name,
       k.name AS category_name, p.unit_price AS list_price, quantity, s.unit_price, revenue
FROM timed s
LEFT JOIN customer_history c ON c.customer_id = customer_key
    AND moment >= coalesce(c.valid_from, '-infinity') AND moment < coalesce(c.valid_to, 'infinity')
LEFT JOIN product_history p ON p.product_id = product_key
    AND moment >= coalesce(p.valid_from, '-infinity') AND moment < coalesce(p.valid_to, 'infinity')
LEFT JOIN shop_categories k ON k.category_id = p.category_id
