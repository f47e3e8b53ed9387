-- Every null in a staged request.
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
)
SELECT table_name, request_id, column_name FROM cells WHERE value IS NULL
