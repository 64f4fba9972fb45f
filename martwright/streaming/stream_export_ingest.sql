SELECT file_name, line_no, position, name AS customer_name, product_name, order_date,
       quantity_ordered, price AS unit_price
FROM valid_purchases
