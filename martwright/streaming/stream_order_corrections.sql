SELECT order_id, correction_id, order_id IN (SELECT order_id FROM mart_order_detail) AS was_stored,
       change_kind = 'delete' AS is_deleted,
       line.customer_id, line.product_id, line.order_date, line.quantity_ordered
FROM winning_corrections LEFT JOIN corrected_lines line USING (order_id)
