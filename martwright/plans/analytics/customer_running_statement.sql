SELECT order_id, customer_id, order_date, row_number() OVER so_far AS line_number,
       round(amount, 2)::DOUBLE AS total, round(sum(amount) OVER so_far, 2)::DOUBLE AS running_total
FROM customer_lines
WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date, order_id)
