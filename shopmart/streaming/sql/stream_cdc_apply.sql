-- The customers after their whole feed.
WITH new_customers AS (
    SELECT * FROM shop_customers ANTI JOIN customer_changes USING (customer_id)
    UNION ALL
    SELECT customer_id, first_name, last_name, email, country, signed_up_at FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) = 1
        AND op <> 'delete'
)
SELECT * FROM new_customers
