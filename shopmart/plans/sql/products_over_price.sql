-- The products priced over 50.
SELECT name, unit_price FROM shop_products WHERE unit_price > 50
