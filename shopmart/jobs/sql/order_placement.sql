-- The lines of the checkouts that are sound throughout, with their new ids.
WITH lines AS (SELECT DISTINCT * FROM staged_order_lines),
sound AS (
    SELECT checkout_id
    FROM lines
    GROUP BY checkout_id
    HAVING count(DISTINCT (customer_id, status, ordered_at)) = 1 AND bool_and(coalesce(
        customer_id IN (SELECT customer_id FROM shop_customers)
        AND product_id IN (SELECT product_id FROM shop_products)
        AND status IN ('pending', 'paid', 'shipped', 'cancelled', 'DEFAULT')
        AND regexp_full_match(ordered_at, '[1-9]\d{3}-.*')
        AND strftime(try_cast(ordered_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = ordered_at
        AND regexp_full_match(quantity, '0*([1-9][0-9]?|100)'), false))
)
SELECT request_id, checkout_id,
       (SELECT coalesce(max(order_id), 0) FROM shop_orders)
           + dense_rank() OVER (ORDER BY checkout_id) AS order_id,
       (SELECT coalesce(max(order_item_id), 0) FROM shop_order_items)
           + row_number() OVER (ORDER BY request_id) AS order_item_id,
       customer_id, replace(status, 'DEFAULT', 'pending') AS status,
       try_cast(ordered_at AS TIMESTAMP) AS ordered_at, product_id,
       try_cast(quantity AS INT) AS quantity, unit_price
FROM lines JOIN sound USING (checkout_id) JOIN shop_products USING (product_id)
