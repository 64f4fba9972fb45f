SELECT order_id, c.new_id AS customer_id, p.new_id AS product_id, order_date, quantity_ordered
FROM mart_order_detail
JOIN (
    SELECT customer_id, row_number()
        OVER (ORDER BY first_name, last_name, address, city, country_id, customer_id) AS new_id
    FROM mart_customer
) c USING (customer_id)
JOIN (
    SELECT product_id, row_number()
        OVER (ORDER BY product_name, product_unit_price, product_category_id, product_id) AS new_id
    FROM mart_product
) p USING (product_id)
