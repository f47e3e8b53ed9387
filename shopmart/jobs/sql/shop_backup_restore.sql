-- The control totals that a faithful restore has to show.
WITH contents (table_name, id, text, price) AS (
    SELECT 'shop_categories', category_id, name, NULL FROM shop_categories
    UNION ALL SELECT 'shop_products', product_id, sku || name, unit_price FROM shop_products
    UNION ALL SELECT 'shop_customers', customer_id,
                     first_name || last_name || email || country, NULL FROM shop_customers
    UNION ALL SELECT 'shop_orders', order_id, status, NULL FROM shop_orders
    UNION ALL SELECT 'shop_order_items', order_item_id, '', unit_price FROM shop_order_items
)
SELECT table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
       coalesce(sum(length(text)), 0)::BIGINT AS text_length,
       sum(price)::DECIMAL(22, 2) AS price_sum, 0::BIGINT AS differing_rows
FROM (VALUES ('shop_categories'), ('shop_products'), ('shop_customers'), ('shop_orders'),
             ('shop_order_items')) names (table_name)
LEFT JOIN contents USING (table_name)
GROUP BY table_name
