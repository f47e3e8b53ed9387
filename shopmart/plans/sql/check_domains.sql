-- Staged values outside their domain.
WITH cells AS (
    SELECT 'staged_customers' AS table_name, *
    FROM (SELECT request_id, COLUMNS(* EXCLUDE (request_id))::VARCHAR FROM staged_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (request_id))))
    UNION
    SELECT 'staged_products' AS table_name, *
    FROM (SELECT request_id, COLUMNS(* EXCLUDE (request_id))::VARCHAR FROM staged_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (request_id))))
    UNION
    SELECT 'staged_order_lines' AS table_name, *
    FROM (SELECT request_id, COLUMNS(* EXCLUDE (request_id))::VARCHAR FROM staged_order_lines)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (request_id))))
),
limits (column_name, longest) AS (
    VALUES ('first_name', 50), ('last_name', 50), ('email', 150), ('country', 60),
           ('sku', 32), ('name', 150)
),
judged AS (
    SELECT *, CASE
        WHEN length(value) > longest THEN 'length'
        WHEN column_name = 'status'
             AND value NOT IN ('pending', 'paid', 'shipped', 'cancelled', 'DEFAULT') THEN 'enum'
        WHEN column_name IN ('category_id', 'customer_id', 'product_id')
             AND value LIKE '-%' THEN 'range'
        WHEN column_name = 'quantity' AND regexp_full_match(value, '-?[0-9]+')
             AND (regexp_full_match(value, '-?0*[1-9][0-9]{5,}')
                  OR try_cast(value AS INT) NOT BETWEEN 0 AND 65535) THEN 'range'
    END AS problem
    FROM cells LEFT JOIN limits USING (column_name)
)
SELECT table_name, request_id, column_name, problem,
       CASE WHEN problem = 'length' THEN length(value)::INT END AS value_length
FROM judged
WHERE problem IS NOT NULL
