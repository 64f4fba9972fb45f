WITH gaps AS (
    SELECT customer_id, order_date AS day,
           lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS previous_day
    FROM mart_order_detail
)
SELECT customer_id, first_name, last_name, country, day::VARCHAR AS order_date,
       previous_day::VARCHAR AS previous_order_date,
       (day - previous_day)::DOUBLE AS max_days_without_order
FROM gaps JOIN mart_customer USING (customer_id) JOIN mart_country USING (country_id)
WHERE previous_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY day - previous_day DESC, day) = 1
ORDER BY max_days_without_order DESC, customer_id DESC
