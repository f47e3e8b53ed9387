-- The outcome of each staged line, judged alone.
WITH judged AS (
    SELECT DISTINCT request_id, checkout_id, quantity, unit_price, CASE
        WHEN l.customer_id IS NULL OR l.product_id IS NULL OR quantity IS NULL THEN 'missing'
        WHEN c.customer_id IS NULL THEN 'unknown_customer'
        WHEN p.product_id IS NULL THEN 'unknown_product'
        WHEN NOT regexp_full_match(quantity, '0*[1-9][0-9]*') THEN 'bad_quantity'
        WHEN NOT regexp_full_match(quantity, '0*([1-9][0-9]?|100)') THEN 'over_limit'
        ELSE 'accepted' END AS outcome
    FROM staged_order_lines l
    LEFT JOIN shop_customers c ON c.customer_id = l.customer_id
    LEFT JOIN shop_products p ON p.product_id = l.product_id
)
SELECT request_id, checkout_id, outcome,
       if(outcome = 'accepted', try_cast(quantity AS INT), NULL) AS quantity,
       if(outcome = 'accepted', unit_price, NULL) AS unit_price
FROM judged
