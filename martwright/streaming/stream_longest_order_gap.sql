WITH gaps AS (
    SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS line_count,
           lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
               AS previous_order_date,
           order_date
    FROM feed_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT *, order_date - previous_order_date AS max_days_without_order
FROM gaps
WHERE previous_order_date IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY customer_id ORDER BY order_date - previous_order_date DESC, order_date) = 1
