WITH mentioned(dimension, name, place) AS (
    SELECT 'country', country, dense_rank() OVER (PARTITION BY country ORDER BY region DESC)
    FROM records
    UNION ALL
    SELECT 'customer', name,
           dense_rank() OVER (PARTITION BY name ORDER BY address DESC, city DESC, country DESC)
    FROM records
    UNION ALL
    SELECT 'product_category', product_category, dense_rank()
               OVER (PARTITION BY product_category ORDER BY product_category_description DESC)
    FROM category_pairs
    UNION ALL
    SELECT 'product', product_name,
           dense_rank() OVER (PARTITION BY product_name ORDER BY price DESC, product_category DESC)
    FROM listings WHERE price IS NOT NULL
)
SELECT dimension, name, max(place) AS variants, count(*) AS mentions,
       count(*) FILTER (place > 1) AS overridden
FROM mentioned
GROUP BY dimension, name
HAVING max(place) > 1
