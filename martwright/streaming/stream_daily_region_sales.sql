SELECT order_date, region_id, region, count(*) AS line_count,
       round(sum(quantity_ordered * product_unit_price::DECIMAL(38, 4)), 2)::DOUBLE AS total
FROM feed_lines
JOIN mart_product USING (product_id)
JOIN mart_customer USING (customer_id)
JOIN mart_country USING (country_id)
JOIN mart_region USING (region_id)
WHERE order_date IS NOT NULL AND quantity_ordered IS NOT NULL
GROUP BY ALL
