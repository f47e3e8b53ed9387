-- The emails of customers in Germany and France.
SELECT customer_id, email FROM shop_customers WHERE country IN ('Germany', 'France')
