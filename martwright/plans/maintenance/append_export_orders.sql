WITH resolved AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, product_id, order_date, quantity_ordered
        ORDER BY file_name, line_no, position
    ) AS copy
    FROM valid_purchases
    JOIN customer_ids USING (name)
    JOIN (SELECT product_name, max(product_id) AS product_id FROM mart_product GROUP BY ALL)
        USING (product_name)
),
held AS (SELECT * EXCLUDE (order_id), count(*) AS copies FROM mart_order_detail GROUP BY ALL)
SELECT (SELECT coalesce(max(order_id), 0) FROM mart_order_detail)
           + row_number() OVER (ORDER BY file_name, line_no, position) AS order_id,
       customer_id, product_id, order_date, quantity_ordered
FROM resolved LEFT JOIN held USING (customer_id, product_id, order_date, quantity_ordered)
WHERE copy > coalesce(copies, 0)
