SELECT order_id, customer_id, order_date,
       row_number() OVER (ORDER BY customer_id, order_date, order_id) AS surrogate_id
FROM mart_order_detail
