WITH buyers AS (
    SELECT customer_id, DATE '2024-12-31' - max(order_date) AS recency_days,
           count(DISTINCT order_date) AS order_days, sum(amount) AS sold, count(*) OVER () AS n
    FROM customer_lines
    WHERE order_date <= DATE '2024-12-31'
    GROUP BY customer_id
)
SELECT customer_id, recency_days, order_days, sold::DOUBLE AS total,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // n AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY sold) - 1) // n AS monetary_score
FROM buyers
