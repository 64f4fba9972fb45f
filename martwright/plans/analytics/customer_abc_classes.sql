WITH placed AS (
    SELECT *, row_number() OVER by_size AS place, sum(sold) OVER by_size AS so_far,
           sum(sold) OVER () AS whole
    FROM (SELECT customer_id, sum(amount) AS sold FROM customer_lines GROUP BY ALL)
    WHERE sold > 0
    WINDOW by_size AS (ORDER BY sold DESC, customer_id)
)
SELECT customer_id, sold::DOUBLE AS total, place,
       so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - sold) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - sold) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM placed
