WITH
-- The export. [\s\v\x{85}\pZ] is Unicode white space.
split_lines AS (
    SELECT file_name, line_no,
           regexp_replace(line_text, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS stripped,
           string_split(stripped, chr(9)) AS fields
    FROM export_lines
),
records AS (
    SELECT *, regexp_extract_all(fields[1], '[^\s\v\x{85}\pZ]+') AS words,
           array_to_string(words, ' ') AS name, words[1] AS first_name,
           coalesce(array_to_string(words[2:], ' '), '') AS last_name,
           fields[2] AS address, fields[3] AS city, fields[4] AS country, fields[5] AS region
    FROM split_lines
    WHERE line_no > 1 AND len(fields) >= 11
),
-- Every position that any list reaches; the shorter lists are null there.
item_texts AS (
    SELECT file_name, line_no, name,
           unnest(generate_series(1, list_max([len(string_split(f, ';')) FOR f IN fields[6:11]])))
               AS position,
           unnest(string_split(fields[6], ';')) AS product_name,
           unnest(string_split(fields[7], ';')) AS product_category,
           unnest(string_split(fields[8], ';')) AS product_category_description,
           unnest(string_split(fields[9], ';')) AS price_text,
           unnest(string_split(fields[10], ';')) AS quantity_text,
           unnest(string_split(fields[11], ';')) AS date_text
    FROM records
),
items AS (
    SELECT *,
           CASE WHEN regexp_full_match(price_text, '-?[0-9]{1,14}([.][0-9]{1,4})?')
                THEN TRY_CAST(price_text AS DECIMAL(18, 4)) END AS price,
           CASE WHEN regexp_full_match(quantity_text, '-?[0-9]{1,9}')
                THEN TRY_CAST(quantity_text AS BIGINT) END AS quantity_ordered,
           CASE WHEN regexp_full_match(date_text, '[0-9]{8}') AND date_text >= '0001'
                THEN try_strptime(date_text, '%Y%m%d')::DATE END AS order_date
    FROM item_texts
),
category_pairs AS (
    FROM items WHERE product_category IS NOT NULL AND product_category_description IS NOT NULL
),
listings AS (
    FROM items
    WHERE product_name IS NOT NULL AND product_category IS NOT NULL AND price_text IS NOT NULL
),
purchases AS (
    FROM items
    WHERE product_name IS NOT NULL AND quantity_text IS NOT NULL AND date_text IS NOT NULL
),
valid_purchases AS (FROM purchases WHERE quantity_ordered IS NOT NULL AND order_date IS NOT NULL),
day_prices AS (
    SELECT product_name, order_date AS price_date, max(price) AS unit_price
    FROM items
    WHERE product_name IS NOT NULL AND price IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
),

-- The tables that a full load makes of the export.
loaded_region AS (
    SELECT row_number() OVER (ORDER BY region) AS region_id, region
    FROM (SELECT DISTINCT region FROM records)
),
loaded_country AS (
    SELECT row_number() OVER (ORDER BY country, region) AS country_id, country, region_id
    FROM (SELECT DISTINCT country, region FROM records) JOIN loaded_region USING (region)
),
loaded_customer AS (
    SELECT row_number() OVER (ORDER BY first_name, last_name, address, city, country)
               AS customer_id,
           first_name, last_name, address, city, country_id, name
    FROM (SELECT DISTINCT name, first_name, last_name, address, city, country FROM records)
    JOIN (SELECT country, max(country_id) AS country_id FROM loaded_country GROUP BY ALL)
        USING (country)
),
loaded_category AS (
    SELECT row_number() OVER (ORDER BY product_category, product_category_description)
               AS product_category_id, *
    FROM (SELECT DISTINCT product_category, product_category_description FROM category_pairs)
),
loaded_product AS (
    SELECT row_number() OVER (ORDER BY product_name, price, product_category) AS product_id,
           product_name, price AS product_unit_price, product_category_id
    FROM (SELECT DISTINCT product_name, price, product_category FROM listings WHERE price NOT NULL)
    JOIN (
        SELECT product_category, max(product_category_id) AS product_category_id
        FROM loaded_category GROUP BY ALL
    ) USING (product_category)
),
loaded_order_detail AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no, position) AS order_id,
           customer_id, product_id, order_date, quantity_ordered
    FROM valid_purchases
    JOIN (SELECT name, max(customer_id) AS customer_id FROM loaded_customer GROUP BY ALL)
        USING (name)
    JOIN (SELECT product_name, max(product_id) AS product_id FROM loaded_product GROUP BY ALL)
        USING (product_name)
),

-- The stored mart.
named_customers AS (
    SELECT *, first_name || ' ' || last_name AS display_name,
           regexp_replace(display_name, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS name
    FROM mart_customer
),
customer_ids AS (SELECT name, max(customer_id) AS customer_id FROM named_customers GROUP BY ALL),
priced_lines AS (
    SELECT *, quantity_ordered * product_unit_price::DECIMAL(38, 4) AS amount,
           year(order_date) AS year, 'Q' || quarter(order_date) AS quarter
    FROM mart_order_detail JOIN mart_product USING (product_id)
),
customer_lines AS (FROM priced_lines JOIN named_customers USING (customer_id)),
country_lines AS (FROM customer_lines JOIN mart_country USING (country_id)),
region_lines AS (FROM country_lines JOIN mart_region USING (region_id)),
category_lines AS (FROM priced_lines JOIN mart_category USING (product_category_id)),
ranked_quarters AS (
    SELECT quarter, year, customer_id, round(sum(amount))::DOUBLE AS total,
           rank() OVER (PARTITION BY year, quarter ORDER BY round(sum(amount)) DESC)
               AS customer_rank
    FROM priced_lines
    GROUP BY quarter, year, customer_id
),
basket_products AS (
    SELECT DISTINCT customer_id, order_date, product_id
    FROM mart_order_detail WHERE quantity_ordered > 0
),

-- Changes to the stored mart.
feed_lines AS (SELECT *, count(*) AS deliveries FROM order_feed GROUP BY ALL),
winning_corrections AS (
    FROM order_corrections
    WHERE order_id IS NOT NULL
      AND (change_kind = 'delete'
           OR (change_kind = 'upsert' AND customer_id IS NOT NULL AND product_id IS NOT NULL
               AND order_date IS NOT NULL AND quantity_ordered IS NOT NULL))
    QUALIFY row_number()
        OVER (PARTITION BY order_id ORDER BY corrected_at DESC, correction_id DESC) = 1
),
corrected_lines AS (
    FROM mart_order_detail ANTI JOIN winning_corrections USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, product_id, order_date, quantity_ordered
    FROM winning_corrections WHERE change_kind = 'upsert'
),
latest_records AS (
    SELECT name, first_name, last_name, address, city, country_id
    FROM records
    JOIN (SELECT country, max(country_id) AS country_id FROM mart_country GROUP BY ALL)
        USING (country)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY file_name DESC, line_no DESC) = 1
),
merged_customers AS (
    SELECT customer_id, s.first_name, s.last_name, coalesce(e.address, s.address) AS address,
           coalesce(e.city, s.city) AS city, coalesce(e.country_id, s.country_id) AS country_id,
           CASE WHEN e.address <> s.address OR e.city <> s.city OR e.country_id <> s.country_id
                THEN 'updated' ELSE 'unchanged' END AS change,
           s.name
    FROM named_customers s
    LEFT JOIN (FROM latest_records JOIN customer_ids USING (name)) e USING (customer_id)
    UNION ALL
    SELECT (SELECT coalesce(max(customer_id), 0) FROM mart_customer)
               + row_number() OVER (ORDER BY first_name, last_name),
           first_name, last_name, address, city, country_id, 'inserted', name
    FROM latest_records ANTI JOIN customer_ids USING (name)
),
merged_products AS (
    SELECT *, false AS is_new FROM mart_product
    UNION ALL
    SELECT (SELECT coalesce(max(product_id), 0) FROM mart_product)
               + row_number() OVER (ORDER BY product_name, price, product_category),
           product_name, price, product_category_id, true
    FROM (
        SELECT product_name, price, product_category FROM listings WHERE price IS NOT NULL
        EXCEPT
        SELECT product_name, product_unit_price, product_category
        FROM mart_product JOIN mart_category USING (product_category_id)
    )
    JOIN (
        SELECT product_category, max(product_category_id) AS product_category_id
        FROM mart_category GROUP BY ALL
    ) USING (product_category)
)
