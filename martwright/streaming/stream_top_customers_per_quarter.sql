WITH all_lines AS (
    FROM mart_order_detail
    UNION ALL
    SELECT order_id, customer_id, product_id, order_date, quantity_ordered
    FROM feed_lines ANTI JOIN mart_order_detail USING (order_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND quantity_ordered IS NOT NULL
),
totals AS (
    SELECT 'Q' || quarter(order_date) AS quarter, year(order_date) AS year, customer_id,
           round(sum(quantity_ordered * product_unit_price::DECIMAL(38, 4))) AS sold
    FROM all_lines JOIN mart_product USING (product_id)
    GROUP BY ALL
)
SELECT quarter, year, customer_id, sold::DOUBLE AS total,
       rank() OVER (PARTITION BY year, quarter ORDER BY sold DESC) AS customer_rank
FROM totals
QUALIFY customer_rank <= 5
