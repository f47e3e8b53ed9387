-- Each inserted line with the product version in force at its time.
WITH product_states AS (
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
sold AS (
    SELECT DISTINCT change_id, order_item_id, product_id, changed_at AS sold_at
    FROM order_item_changes
    WHERE op = 'insert'
)
SELECT s.*, version_no, category_id, name AS product_name, unit_price AS list_price
FROM sold s
LEFT JOIN product_history h ON h.product_id = s.product_id
    AND sold_at >= coalesce(valid_from, '-infinity') AND sold_at < coalesce(valid_to, 'infinity')
