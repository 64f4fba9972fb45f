WITH orphans(table_name, column_name, missing_id, row_id) AS (
    SELECT 'country', 'region_id', region_id, country_id
    FROM mart_country ANTI JOIN mart_region USING (region_id)
    UNION ALL
    SELECT 'customer', 'country_id', country_id, customer_id
    FROM mart_customer ANTI JOIN mart_country USING (country_id)
    UNION ALL
    SELECT 'product', 'product_category_id', product_category_id, product_id
    FROM mart_product ANTI JOIN mart_category USING (product_category_id)
    UNION ALL
    SELECT 'order_detail', 'customer_id', customer_id, order_id
    FROM mart_order_detail ANTI JOIN mart_customer USING (customer_id)
    UNION ALL
    SELECT 'order_detail', 'product_id', product_id, order_id
    FROM mart_order_detail ANTI JOIN mart_product USING (product_id)
)
SELECT table_name, column_name, missing_id, count(*) AS row_count, min(row_id) AS first_row_id
FROM orphans
GROUP BY ALL
