WITH appended AS (
    SELECT name, product_name, order_date, quantity_ordered
    FROM valid_purchases
    SEMI JOIN merged_customers USING (name)
    SEMI JOIN merged_products USING (product_name)
    EXCEPT ALL
    SELECT name, product_name, order_date, quantity_ordered
    FROM mart_order_detail
    JOIN merged_customers USING (customer_id)
    JOIN merged_products USING (product_id)
)
SELECT 'customer' AS table_name, count(*) FILTER (change <> 'inserted') AS rows_before,
       count(*) FILTER (change = 'inserted') AS inserted,
       count(*) FILTER (change = 'updated') AS updated, coalesce(max(customer_id), 0) AS max_id
FROM merged_customers
UNION ALL
SELECT 'product', count(*) FILTER (NOT is_new), count(*) FILTER (is_new), 0,
       coalesce(max(product_id), 0)
FROM merged_products
UNION ALL
SELECT 'order_detail', count(*), (SELECT count(*) FROM appended), 0,
       coalesce(max(order_id), 0) + (SELECT count(*) FROM appended)
FROM mart_order_detail
