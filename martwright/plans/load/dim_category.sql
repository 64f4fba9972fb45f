SELECT product_category_id, product_category, product_category_description FROM loaded_category
