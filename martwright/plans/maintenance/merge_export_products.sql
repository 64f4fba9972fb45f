SELECT product_id, product_name, product_unit_price, product_category_id, is_new
FROM merged_products
