-- Type, rows, nulls and cardinality of every stored and staged column.
WITH counts AS (
    SELECT 'shop_categories' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM shop_categories)
    UNPIVOT (n FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_products' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM shop_products)
    UNPIVOT (n FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_customers' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM shop_customers)
    UNPIVOT (n FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_orders' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM shop_orders)
    UNPIVOT (n FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_order_items' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM shop_order_items)
    UNPIVOT (n FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staged_customers' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM staged_customers)
    UNPIVOT (n FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staged_products' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM staged_products)
    UNPIVOT (n FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staged_order_lines' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM staged_order_lines)
    UNPIVOT (n FOR column_name IN (COLUMNS(*)))
),
type_names (data_type, spark_type) AS (
    VALUES ('INTEGER', 'int'), ('VARCHAR', 'string'),
           ('TIMESTAMP', 'timestamp_ntz'), ('TIMESTAMP WITH TIME ZONE', 'timestamp')
)
SELECT table_name, column_name, ordinal_position AS position,
       coalesce(spark_type, lower(data_type)) AS data_type,
       n[1] AS row_count, n[1] - n[2] AS null_count, n[3] AS distinct_count
FROM counts
JOIN information_schema.columns USING (table_name, column_name)
LEFT JOIN type_names USING (data_type)
