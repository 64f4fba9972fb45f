SELECT customer_id, product_id, order_date, quantity_ordered, count(*) AS copies,
       min(order_id) AS first_order_id,
       ((count(*) - 1) * (quantity_ordered * product_unit_price::DECIMAL(38, 4)))::DOUBLE
           AS surplus_amount
FROM mart_order_detail LEFT JOIN mart_product USING (product_id)
GROUP BY customer_id, product_id, order_date, quantity_ordered, product_unit_price
HAVING count(*) > 1
