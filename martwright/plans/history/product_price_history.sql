WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY price_date)
              - row_number() OVER (PARTITION BY product_name, unit_price ORDER BY price_date)
              AS island
    FROM day_prices
)
SELECT product_name, min(price_date) AS valid_from,
       lead(min(price_date)) OVER (PARTITION BY product_name ORDER BY min(price_date)) AS valid_to,
       unit_price, count(*) AS listed_days
FROM islands
GROUP BY product_name, unit_price, island
