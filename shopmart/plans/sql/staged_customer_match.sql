-- Sign-up requests and customers paired by email, with the unmatched rows of both.
SELECT CASE WHEN request_id IS NULL THEN 'shop' WHEN customer_id IS NULL THEN 'staged'
            ELSE 'both' END AS side,
       customer_id, request_id, coalesce(c.email, s.email) AS email,
       c.country AS shop_country, s.country AS staged_country
FROM shop_customers c FULL JOIN staged_customers s ON c.email = s.email
