SELECT order_id, customer_id, product_id, order_date, quantity_ordered FROM loaded_order_detail
