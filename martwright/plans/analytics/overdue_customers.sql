WITH gaps AS (
    SELECT *,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (
        SELECT DISTINCT customer_id, order_date
        FROM mart_order_detail SEMI JOIN mart_customer USING (customer_id)
        WHERE order_date <= DATE '2024-12-31'
    )
)
SELECT customer_id, count(*) AS order_days, max(order_date) AS last_order_date,
       DATE '2024-12-31' - max(order_date) AS days_silent, max(gap) AS longest_gap,
       median(gap) AS median_gap
FROM gaps
GROUP BY customer_id
HAVING order_days >= 5 AND days_silent > longest_gap
