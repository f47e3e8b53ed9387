-- How many rows of each table meet their constraints.
WITH kept_categories AS (
    SELECT min(category_id) AS id FROM shop_categories WHERE length(name) <= 100 GROUP BY name
),
kept_products AS (
    SELECT min(product_id) AS id FROM shop_products
    WHERE category_id IN (FROM kept_categories)
      AND unit_price >= 0 AND length(sku) <= 32 AND length(name) <= 150
    GROUP BY sku
),
kept_customers AS (
    SELECT min(customer_id) AS id FROM shop_customers
    WHERE length(first_name) <= 50 AND length(last_name) <= 50
      AND length(email) <= 150 AND length(country) <= 60
    GROUP BY email
),
kept_orders AS (
    SELECT order_id AS id FROM shop_orders
    WHERE customer_id IN (FROM kept_customers)
      AND status IN ('pending', 'paid', 'shipped', 'cancelled')
),
kept_lines AS (
    SELECT order_item_id AS id FROM shop_order_items
    WHERE order_id IN (FROM kept_orders) AND product_id IN (FROM kept_products)
      AND quantity BETWEEN 1 AND 65535
),
fates (table_name, id) AS (
    SELECT 'shop_categories', id FROM shop_categories LEFT JOIN kept_categories ON id = category_id
    UNION ALL
    SELECT 'shop_products', id FROM shop_products LEFT JOIN kept_products ON id = product_id
    UNION ALL
    SELECT 'shop_customers', id FROM shop_customers LEFT JOIN kept_customers ON id = customer_id
    UNION ALL
    SELECT 'shop_orders', id FROM shop_orders LEFT JOIN kept_orders ON id = order_id
    UNION ALL
    SELECT 'shop_order_items', id FROM shop_order_items LEFT JOIN kept_lines ON id = order_item_id
)
SELECT table_name, count(id) AS stored_rows, count(fates.table_name) - count(id) AS refused_rows,
       coalesce(max(id) + 1, 1) AS next_id
FROM (VALUES ('shop_categories'), ('shop_products'), ('shop_customers'), ('shop_orders'),
             ('shop_order_items')) names (table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
