SELECT region, country, round(sum(amount))::DOUBLE AS country_total,
       rank() OVER (PARTITION BY region ORDER BY sum(amount) DESC) AS country_regional_rank
FROM region_lines
GROUP BY region, country
QUALIFY country_regional_rank = 1
ORDER BY region, country
