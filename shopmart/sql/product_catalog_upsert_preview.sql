-- The products after the price list has been merged by SKU.
WITH winners AS (
    SELECT sku, category_id, name, try_cast(unit_price AS DECIMAL(10, 2)) AS price
    FROM staged_products
    WHERE category_id IN (SELECT category_id FROM shop_categories)
      AND length(sku) <= 32 AND length(name) <= 150
      AND regexp_full_match(unit_price, '[0-9]{1,8}(\.[0-9]{1,2})?')
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY request_id DESC) = 1
),
merged AS (
    SELECT sku, product_id, coalesce(w.category_id, p.category_id) AS category_id,
           coalesce(w.name, p.name) AS name, coalesce(price, p.unit_price) AS unit_price,
           created_at, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS run_time,
           CASE WHEN product_id IS NULL THEN 'inserted'
                WHEN w.category_id <> p.category_id OR w.name <> p.name OR price <> p.unit_price
                    THEN 'updated'
                ELSE 'kept' END AS action
    FROM shop_products p FULL JOIN winners w USING (sku)
)
SELECT sku,
       coalesce(product_id, coalesce(max(product_id) OVER (), 0)
                            + row_number() OVER (PARTITION BY action ORDER BY sku)) AS product_id,
       category_id, name, unit_price, coalesce(created_at, run_time) AS created_at,
       if(action = 'kept', NULL, run_time) AS touched_at, action
FROM merged
