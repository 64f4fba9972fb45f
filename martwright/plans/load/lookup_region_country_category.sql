SELECT 'region' AS dimension, region AS name, max(region_id) AS id FROM mart_region GROUP BY ALL
UNION ALL
SELECT 'country', country, max(country_id) FROM mart_country GROUP BY ALL
UNION ALL
SELECT 'product_category', product_category, max(product_category_id)
FROM mart_category GROUP BY ALL
