SELECT product_category, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
       round(sum(amount), 2)::DOUBLE AS total
FROM region_lines JOIN mart_category USING (product_category_id)
WHERE region = 'North Velmora'
GROUP BY product_category
