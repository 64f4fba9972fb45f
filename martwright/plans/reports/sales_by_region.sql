SELECT region, round(sum(amount), 2)::DOUBLE AS total
FROM region_lines
GROUP BY region_id, region
ORDER BY total DESC, region
