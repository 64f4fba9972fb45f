SELECT country, round(sum(amount))::DOUBLE AS total
FROM country_lines
GROUP BY country
ORDER BY total DESC, country
