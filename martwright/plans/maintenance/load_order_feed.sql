SELECT order_id, deliveries,
       CASE WHEN order_id IN (SELECT order_id FROM mart_order_detail) THEN 'already_stored'
            WHEN customer_id IS NULL OR product_id IS NULL OR order_date IS NULL
                 OR quantity_ordered IS NULL THEN 'null_value'
            WHEN customer_id NOT IN (SELECT customer_id FROM mart_customer) THEN 'unknown_customer'
            WHEN product_id NOT IN (SELECT product_id FROM mart_product) THEN 'unknown_product'
            ELSE 'inserted' END AS outcome
FROM feed_lines
