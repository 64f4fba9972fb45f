WITH all_lines AS (FROM mart_order_detail UNION ALL SELECT * EXCLUDE (sent_at) FROM order_feed),
nulls AS (
    UNPIVOT (
        SELECT 'mart_region' AS table_name, count(*) - count(COLUMNS(*)) FROM mart_region
        UNION ALL BY NAME
        SELECT 'mart_country' AS table_name, count(*) - count(COLUMNS(*)) FROM mart_country
        UNION ALL BY NAME
        SELECT 'mart_customer' AS table_name, count(*) - count(COLUMNS(*)) FROM mart_customer
        UNION ALL BY NAME
        SELECT 'mart_category' AS table_name, count(*) - count(COLUMNS(*)) FROM mart_category
        UNION ALL BY NAME
        SELECT 'mart_product' AS table_name, count(*) - count(COLUMNS(*)) FROM mart_product
        UNION ALL BY NAME
        SELECT 'mart_order_detail' AS table_name, count(*) - count(COLUMNS(*)) FROM all_lines
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE violations
),
primary_keys(table_name, column_name, violations) AS (
    SELECT 'mart_region', 'region_id', count(region_id) - count(DISTINCT region_id)
    FROM mart_region
    UNION ALL
    SELECT 'mart_country', 'country_id', count(country_id) - count(DISTINCT country_id)
    FROM mart_country
    UNION ALL
    SELECT 'mart_customer', 'customer_id', count(customer_id) - count(DISTINCT customer_id)
    FROM mart_customer
    UNION ALL
    SELECT 'mart_category', 'product_category_id',
           count(product_category_id) - count(DISTINCT product_category_id)
    FROM mart_category
    UNION ALL
    SELECT 'mart_product', 'product_id', count(product_id) - count(DISTINCT product_id)
    FROM mart_product
    UNION ALL
    SELECT 'mart_order_detail', 'order_id', count(order_id) - count(DISTINCT order_id)
    FROM all_lines
),
foreign_keys(table_name, column_name, violations) AS (
    SELECT 'mart_country', 'region_id', count(region_id)
    FROM mart_country ANTI JOIN mart_region USING (region_id)
    UNION ALL
    SELECT 'mart_customer', 'country_id', count(country_id)
    FROM mart_customer ANTI JOIN mart_country USING (country_id)
    UNION ALL
    SELECT 'mart_product', 'product_category_id', count(product_category_id)
    FROM mart_product ANTI JOIN mart_category USING (product_category_id)
    UNION ALL
    SELECT 'mart_order_detail', 'customer_id', count(customer_id)
    FROM all_lines ANTI JOIN mart_customer USING (customer_id)
    UNION ALL
    SELECT 'mart_order_detail', 'product_id', count(product_id)
    FROM all_lines ANTI JOIN mart_product USING (product_id)
)
SELECT table_name, 'not_null' AS constraint_kind, column_name, violations FROM nulls
UNION ALL
SELECT table_name, 'primary_key', column_name, violations FROM primary_keys
UNION ALL
SELECT table_name, 'foreign_key', column_name, violations FROM foreign_keys
