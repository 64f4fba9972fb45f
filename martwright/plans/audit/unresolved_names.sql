WITH mentioned(dimension, name, file_name) AS (
    SELECT 'customer', name, file_name FROM records
    UNION ALL SELECT 'country', country, file_name FROM records
    UNION ALL SELECT 'region', region, file_name FROM records
    UNION ALL SELECT 'product', product_name, file_name FROM items
    UNION ALL SELECT 'product_category', product_category, file_name FROM items
),
known(dimension, name) AS (
    SELECT 'customer', name FROM named_customers
    UNION ALL SELECT 'country', country FROM mart_country
    UNION ALL SELECT 'region', region FROM mart_region
    UNION ALL SELECT 'product', product_name FROM mart_product
    UNION ALL SELECT 'product_category', product_category FROM mart_category
)
SELECT dimension, name, count(*) AS mentions, min(file_name) AS first_file_name
FROM mentioned ANTI JOIN known USING (dimension, name)
WHERE name IS NOT NULL
GROUP BY dimension, name
