WITH chunked AS (
    SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY order_id) + 999) // 1000
                  AS chunk_no
    FROM region_lines JOIN mart_category USING (product_category_id)
),
packed AS (
    SELECT customer_id, chunk_no, count(*) AS purchases, [
        name, address, city, country, region,
        string_agg(replace(product_name, ';', ' '), ';' ORDER BY order_id),
        string_agg(replace(product_category, ';', ' '), ';' ORDER BY order_id),
        string_agg(replace(product_category_description, ';', ' '), ';' ORDER BY order_id),
        string_agg(product_unit_price, ';' ORDER BY order_id),
        string_agg(quantity_ordered, ';' ORDER BY order_id),
        string_agg(strftime(order_date, '%Y%m%d'), ';' ORDER BY order_id)
    ] AS fields
    FROM chunked
    GROUP BY customer_id, chunk_no, name, address, city, country, region
)
SELECT customer_id, chunk_no, purchases,
       array_to_string([regexp_replace(f, '[\t\r\n]', ' ', 'g') FOR f IN fields], chr(9))
           AS line_text
FROM packed
