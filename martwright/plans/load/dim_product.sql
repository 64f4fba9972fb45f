SELECT product_id, product_name, product_unit_price, product_category_id FROM loaded_product
