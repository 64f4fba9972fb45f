SELECT display_name AS name, product_name, order_date::VARCHAR AS order_date,
       product_unit_price::DOUBLE AS product_unit_price, quantity_ordered,
       round(amount, 2)::DOUBLE AS total
FROM customer_lines
WHERE customer_id = (SELECT customer_id FROM customer_ids WHERE name = 'Zorvane O''Quillomar')
