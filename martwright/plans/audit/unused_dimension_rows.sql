WITH used_customers AS (FROM mart_customer SEMI JOIN mart_order_detail USING (customer_id)),
used_countries AS (FROM mart_country SEMI JOIN used_customers USING (country_id)),
used_products AS (FROM mart_product SEMI JOIN mart_order_detail USING (product_id))
SELECT 'customer' AS dimension, customer_id AS id, display_name AS name
FROM named_customers ANTI JOIN used_customers USING (customer_id)
UNION ALL
SELECT 'country', country_id, country FROM mart_country ANTI JOIN used_countries USING (country_id)
UNION ALL
SELECT 'region', region_id, region FROM mart_region ANTI JOIN used_countries USING (region_id)
UNION ALL
SELECT 'product', product_id, product_name
FROM mart_product ANTI JOIN used_products USING (product_id)
UNION ALL
SELECT 'product_category', product_category_id, product_category
FROM mart_category ANTI JOIN used_products USING (product_category_id)
