WITH visits AS (
    SELECT country, customer_id, order_date AS day, sum(amount) AS sold
    FROM country_lines
    GROUP BY ALL
)
SELECT country, day + age::INTEGER AS order_date,
       (sum(sold) FILTER (age = 0))::DOUBLE AS day_total, sum(sold)::DOUBLE AS total_30d,
       count(DISTINCT customer_id) AS customers_30d
FROM (SELECT *, unnest(range(30)) AS age FROM visits)
GROUP BY 1, 2
HAVING min(age) = 0
