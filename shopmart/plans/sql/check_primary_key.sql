-- Null and repeated values of four proposed keys.
WITH proposed (key_name, key_1, key_2, width) AS (
    SELECT 'line', order_item_id, NULL::BIGINT, 1 FROM shop_order_items
    UNION ALL SELECT 'order_product', order_id, product_id, 2 FROM shop_order_items
    UNION ALL SELECT 'request', request_id, NULL, 1 FROM staged_order_lines
    UNION ALL SELECT 'checkout_product', checkout_id, product_id, 2 FROM staged_order_lines
),
counted AS (
    SELECT key_name, key_1, key_2, count(*) AS row_count,
           if(key_1 IS NULL OR (width = 2 AND key_2 IS NULL), 'null', 'repeated') AS problem
    FROM proposed
    GROUP BY ALL
)
SELECT * FROM counted WHERE problem = 'null' OR row_count > 1
