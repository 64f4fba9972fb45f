WITH sales AS (
    SELECT country, year, quarter, date_trunc('quarter', order_date) AS start, sum(amount) AS sold
    FROM country_lines
    GROUP BY ALL
)
SELECT s.country, s.year, s.quarter, s.sold::DOUBLE AS total,
       (s.sold - q.sold)::DOUBLE / q.sold::DOUBLE AS quarter_growth,
       (s.sold - y.sold)::DOUBLE / y.sold::DOUBLE AS year_growth
FROM sales s
LEFT JOIN sales q ON q.country = s.country AND q.start = s.start - INTERVAL 3 MONTH AND q.sold > 0
LEFT JOIN sales y ON y.country = s.country AND y.start = s.start - INTERVAL 1 YEAR AND y.sold > 0
