-- Every email that each customer has held.
SELECT customer_id, email FROM shop_customers
UNION
SELECT customer_id, email FROM customer_changes
