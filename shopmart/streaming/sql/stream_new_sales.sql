-- Each inserted line with each insert of its order that is not cancelled.
SELECT DISTINCT l.change_id AS line_change_id, o.change_id AS order_change_id, order_item_id,
       order_id, product_id, customer_id, ordered_at,
       (quantity * unit_price)::DECIMAL(12, 2) AS revenue
FROM order_item_changes l JOIN order_changes o USING (order_id)
WHERE l.op = 'insert' AND o.op = 'insert' AND status <> 'cancelled'
