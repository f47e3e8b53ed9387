-- The orders after the start of March 2026.
SELECT * FROM shop_orders WHERE ordered_at > TIMESTAMP '2026-03-01 00:00:00'
