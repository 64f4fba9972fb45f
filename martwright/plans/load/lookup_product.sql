SELECT product_name, product_id, product_unit_price
FROM mart_product
QUALIFY product_id = max(product_id) OVER (PARTITION BY product_name)
