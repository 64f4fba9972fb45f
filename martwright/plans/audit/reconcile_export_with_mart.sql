SELECT name AS customer_name, product_name, order_date, quantity_ordered,
       count(*) FILTER (side = 'export') AS export_count,
       count(*) FILTER (side = 'mart') AS mart_count
FROM (
    SELECT 'export' AS side, name, product_name, order_date, quantity_ordered FROM valid_purchases
    UNION ALL
    SELECT 'mart', name, product_name, order_date, quantity_ordered FROM customer_lines
)
WHERE year(order_date) = 2024 AND month(order_date) = 12
GROUP BY name, product_name, order_date, quantity_ordered
HAVING export_count <> mart_count
