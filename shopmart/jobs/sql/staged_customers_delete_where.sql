-- The sign-up requests that are not from Portugal.
SELECT * FROM staged_customers WHERE country IS DISTINCT FROM 'Portugal'
