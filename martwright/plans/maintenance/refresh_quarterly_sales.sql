WITH touched AS (
    SELECT year(order_date) AS year, 'Q' || quarter(order_date) AS quarter
    FROM (
        SELECT order_date FROM winning_corrections WHERE change_kind = 'upsert'
        UNION
        SELECT order_date FROM mart_order_detail SEMI JOIN winning_corrections USING (order_id)
    )
),
totals AS (
    SELECT 'Q' || quarter(order_date) AS quarter, year(order_date) AS year, customer_id,
           round(sum(quantity_ordered * product_unit_price::DECIMAL(38, 4)))::DOUBLE AS total
    FROM corrected_lines JOIN mart_product USING (product_id)
    GROUP BY ALL
)
SELECT *, EXISTS (FROM touched t WHERE t.year = totals.year AND t.quarter = totals.quarter)
              AS refreshed
FROM totals
