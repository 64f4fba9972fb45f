WITH lines AS (
    SELECT l.*, c.name, p.product_name
    FROM mart_order_detail l
    LEFT JOIN named_customers c USING (customer_id)
    LEFT JOIN mart_product p USING (product_id)
),
lost AS (
    SELECT 'customer' AS dimension, customer_id AS id, product_name AS partner, order_id,
           order_date, quantity_ordered
    FROM lines WHERE name IS NULL
    UNION ALL
    SELECT 'product', product_id, name, order_id, order_date, quantity_ordered
    FROM lines WHERE product_name IS NULL
),
strangers AS (
    SELECT 'customer' AS dimension, product_name AS partner, order_date, quantity_ordered,
           file_name, line_no, position, name, address, city, NULL::DECIMAL(18, 4) AS unit_price,
           (SELECT max(country_id) FROM mart_country c WHERE c.country = r.country) AS parent_id
    FROM valid_purchases JOIN records r USING (file_name, line_no, name)
    WHERE name NOT IN (SELECT name FROM named_customers)
    UNION ALL
    SELECT 'product', name, order_date, quantity_ordered, file_name, line_no, position,
           product_name, NULL, NULL, price,
           (SELECT max(product_category_id) FROM mart_category c
            WHERE c.product_category = p.product_category)
    FROM valid_purchases p
    WHERE product_name NOT IN (SELECT product_name FROM mart_product)
),
candidates AS (
    SELECT dimension, id, count(DISTINCT order_id) AS support,
           first(struct_pack(name, address, city, unit_price, parent_id)
                 ORDER BY file_name, line_no, position) AS supplied
    FROM lost JOIN strangers USING (dimension, partner, order_date, quantity_ordered)
    GROUP BY dimension, id, name
    QUALIFY rank() OVER (PARTITION BY dimension, id ORDER BY count(DISTINCT order_id) DESC) = 1
),
best AS (
    SELECT dimension, id, support, if(count(*) = 1, first(supplied), NULL) AS found
    FROM candidates GROUP BY ALL
)
SELECT dimension, id, coalesce(support, 0) AS support, found.name, found.address, found.city,
       found.unit_price, found.parent_id,
       found.parent_id IS NOT NULL AND (dimension = 'customer' OR found.unit_price IS NOT NULL)
           AS restored
FROM (SELECT DISTINCT dimension, id FROM lost) LEFT JOIN best USING (dimension, id)
