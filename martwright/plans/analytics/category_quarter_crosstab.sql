SELECT product_category, year,
       round(coalesce(sum(amount) FILTER (quarter = 'Q1'), 0), 2)::DOUBLE AS q1_total,
       round(coalesce(sum(amount) FILTER (quarter = 'Q2'), 0), 2)::DOUBLE AS q2_total,
       round(coalesce(sum(amount) FILTER (quarter = 'Q3'), 0), 2)::DOUBLE AS q3_total,
       round(coalesce(sum(amount) FILTER (quarter = 'Q4'), 0), 2)::DOUBLE AS q4_total,
       round(sum(amount), 2)::DOUBLE AS year_total
FROM category_lines
GROUP BY product_category, year
