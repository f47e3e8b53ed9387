-- Each sold product's revenue at the prices paid and at its current price.
SELECT product_id, p.unit_price AS current_price, sum(quantity)::BIGINT AS units,
       sum(quantity * l.unit_price)::DECIMAL(22, 2) AS paid_revenue,
       sum(quantity * p.unit_price)::DECIMAL(22, 2) AS current_revenue,
       count(*) FILTER (l.unit_price < p.unit_price) AS lines_below,
       count(*) FILTER (l.unit_price > p.unit_price) AS lines_above
FROM shop_order_items l JOIN shop_orders USING (order_id) JOIN shop_products p USING (product_id)
WHERE status <> 'cancelled'
GROUP BY product_id, p.unit_price
