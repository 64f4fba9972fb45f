SELECT product_category, max(product_category_id) AS product_category_id
FROM mart_category
GROUP BY ALL
