-- The customers, with those of Portugal moved to Spain.
SELECT * REPLACE (if(country = 'Portugal', 'Spain', country) AS country) FROM shop_customers
