SELECT region, country, round(sum(amount))::DOUBLE AS country_total,
       rank() OVER (PARTITION BY region ORDER BY round(sum(amount)) DESC) AS total_rank
FROM region_lines
GROUP BY region, country
ORDER BY region, total_rank, country
