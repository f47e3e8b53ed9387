-- Per checkout, the lines that ask for more than 100.
WITH lines AS (
    SELECT DISTINCT request_id, checkout_id,
           regexp_full_match(quantity, '0*[1-9][0-9]{2,}')
               AND NOT regexp_full_match(quantity, '0*100') AS offends
    FROM staged_order_lines
)
SELECT checkout_id, count(*) AS line_count, count(*) FILTER (offends) AS offending_lines,
       min(request_id) FILTER (offends) AS first_offender, offending_lines > 0 AS refused
FROM lines
GROUP BY checkout_id
