-- Every version of every customer.
WITH customer_states AS (
    SELECT customer_id, NULL::TIMESTAMPTZ AS valid_from,
           struct_pack(first_name, last_name, email, country) AS state
    FROM shop_customers
    UNION ALL
    SELECT customer_id, changed_at,
           if(op = 'delete', NULL, struct_pack(first_name, last_name, email, country))
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
),
customer_periods AS (
    SELECT * FROM customer_states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
),
customer_history AS (
    SELECT customer_id, (count(state) OVER by_customer)::INT AS version_no,
           state.first_name, state.last_name, state.email, state.country,
           valid_from, lead(valid_from) OVER by_customer AS valid_to,
           valid_to IS NULL AS is_current
    FROM customer_periods
    WINDOW by_customer AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY state IS NOT NULL
)
SELECT * FROM customer_history
