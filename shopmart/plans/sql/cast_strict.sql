-- Each staged text that stands for a number, date or time, typed if it is well formed.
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
parsed AS (
    SELECT *,
        CASE WHEN column_name = 'quantity' AND regexp_full_match(value, '-?[0-9]{1,9}')
             THEN try_cast(value AS INT) END AS int_value,
        CASE WHEN column_name = 'unit_price'
                  AND regexp_full_match(value, '-?[0-9]{1,8}(\.[0-9]{1,2})?')
             THEN try_cast(value AS DECIMAL(10, 2)) END AS decimal_value,
        CASE WHEN column_name = 'signed_up_at' AND regexp_full_match(value, '[1-9]\d{3}-\d\d-\d\d')
             THEN try_cast(value AS DATE) END AS date_value,
        CASE WHEN column_name = 'ordered_at' AND regexp_full_match(value, '[1-9]\d{3}-.*')
                  AND strftime(try_cast(value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = value
             THEN try_cast(value AS TIMESTAMP) END AS time_value
    FROM cells
    WHERE column_name IN ('quantity', 'unit_price', 'signed_up_at', 'ordered_at')
)
SELECT table_name, request_id, column_name, value AS raw_value,
       CASE WHEN value IS NULL THEN 'null'
            WHEN concat(int_value, decimal_value, date_value, time_value) = '' THEN 'bad'
            ELSE 'ok' END AS outcome,
       int_value, decimal_value, date_value, time_value
FROM parsed
