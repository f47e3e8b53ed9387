-- The number of customers.
SELECT count(*) AS customers FROM shop_customers
