-- The outcome of each sign-up request.
WITH checked AS (
    SELECT DISTINCT request_id, email, try_cast(signed_up_at AS DATE) AS day, CASE
        WHEN first_name || last_name || email || country || signed_up_at IS NULL THEN 'missing'
        WHEN length(first_name) > 50 OR length(last_name) > 50
             OR length(email) > 150 OR length(country) > 60 THEN 'too_long'
        WHEN day IS NULL OR NOT regexp_full_match(signed_up_at, '[1-9]\d{3}-\d\d-\d\d')
             THEN 'bad_date'
    END AS fault
    FROM staged_customers
),
decided AS (
    SELECT *, coalesce(fault, if(
        email IN (SELECT email FROM shop_customers)
            OR request_id > min(request_id) OVER (PARTITION BY email, fault),
        'duplicate', 'inserted')) AS outcome
    FROM checked
)
SELECT request_id, outcome, email, if(outcome = 'inserted', day, NULL) AS signed_up_at,
       CASE WHEN outcome = 'inserted' THEN
           (SELECT coalesce(max(customer_id), 0) FROM shop_customers)
           + row_number() OVER (PARTITION BY outcome ORDER BY request_id)
       END AS customer_id
FROM decided
