SELECT CASE grouping(region, country, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'country' WHEN 3 THEN 'region' ELSE 'all'
       END AS level,
       region, country, city, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count, round(sum(amount), 2)::DOUBLE AS total
FROM region_lines
GROUP BY ROLLUP (region, country, city)
HAVING count(*) > 0
