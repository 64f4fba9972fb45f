SELECT 'country' AS table_name, row_number() OVER (ORDER BY country, region) AS id,
       country AS name, max(region_id) AS parent_id, NULL::BIGINT AS product_id,
       NULL::DATE AS order_date, NULL::BIGINT AS quantity_ordered
FROM records JOIN mart_region USING (region)
GROUP BY country, region
UNION ALL
SELECT 'customer', row_number() OVER (ORDER BY first_name, last_name, address, city, country),
       name, max(country_id), NULL, NULL, NULL
FROM records JOIN mart_country USING (country)
GROUP BY name, first_name, last_name, address, city, country
UNION ALL
SELECT 'product', row_number() OVER (ORDER BY product_name, price, product_category),
       product_name, max(product_category_id), NULL, NULL, NULL
FROM listings JOIN mart_category USING (product_category)
WHERE price IS NOT NULL
GROUP BY product_name, price, product_category
UNION ALL
SELECT 'order_detail', row_number() OVER (ORDER BY file_name, line_no, position),
       NULL, customer_id, product_id, order_date, quantity_ordered
FROM valid_purchases
JOIN customer_ids USING (name)
JOIN (SELECT product_name, max(product_id) AS product_id FROM mart_product GROUP BY ALL)
    USING (product_name)
