SELECT order_id, customer_id, product_id, quantity_ordered,
       median(quantity_ordered) OVER (PARTITION BY customer_id) AS customer_median,
       median(quantity_ordered) OVER (PARTITION BY product_id) AS product_median
FROM mart_order_detail
WHERE quantity_ordered > 0
QUALIFY quantity_ordered > 20 * greatest(customer_median, product_median)
