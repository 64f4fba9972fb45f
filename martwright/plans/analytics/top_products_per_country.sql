WITH sales AS (
    SELECT country, product_id, product_name, sum(amount) AS sold,
           sum(sum(amount)) OVER (PARTITION BY country) AS whole
    FROM country_lines
    GROUP BY country, product_id, product_name
)
SELECT country, product_id, product_name, sold::DOUBLE AS total,
       rank() OVER (PARTITION BY country ORDER BY sold DESC) AS product_rank,
       CASE WHEN whole > 0 THEN sold::DOUBLE / whole::DOUBLE END AS share
FROM sales
QUALIFY product_rank <= 10
