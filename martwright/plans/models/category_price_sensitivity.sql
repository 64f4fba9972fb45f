SELECT product_category, count(*) AS line_count,
       CASE WHEN count(DISTINCT product_unit_price) > 1
            THEN regr_slope(ln(quantity_ordered), ln(product_unit_price)) END AS slope,
       CASE WHEN count(DISTINCT product_unit_price) > 1
            THEN regr_intercept(ln(quantity_ordered), ln(product_unit_price)) END AS intercept
FROM category_lines
WHERE quantity_ordered > 0 AND product_unit_price > 0
GROUP BY product_category
