WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
        FROM customer_lines
        GROUP BY customer_id
    )
)
SELECT cohort_month, date_diff('month', cohort_month, order_date) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(amount)::DOUBLE AS total
FROM customer_lines JOIN members USING (customer_id)
GROUP BY 1, 2, 3
