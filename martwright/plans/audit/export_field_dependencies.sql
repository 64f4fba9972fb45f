WITH flat AS (
    SELECT [name, address, city, country, region, product_name, product_category,
            product_category_description, coalesce(price::VARCHAR, price_text), quantity_text,
            date_text] AS field
    FROM items JOIN records USING (file_name, line_no, name)
    WHERE list_count(field) = 11
),
pairs AS (
    FROM range(1, 12) a(determinant_no), range(1, 12) b(dependent_no)
    WHERE determinant_no <> dependent_no
),
per_value AS (
    SELECT determinant_no, dependent_no, value, sum(n) AS total, sum(n) - max(n) AS surplus
    FROM (
        SELECT determinant_no, dependent_no, field[determinant_no] AS value,
               field[dependent_no], count(*) AS n
        FROM flat, pairs GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT determinant_no, dependent_no, count(value) AS determinant_values,
       count(*) FILTER (surplus > 0) AS conflicting_values,
       coalesce(sum(surplus), 0)::BIGINT AS violating_rows,
       coalesce(1 - sum(surplus) / sum(total), 1) AS strength
FROM pairs LEFT JOIN per_value USING (determinant_no, dependent_no)
GROUP BY ALL
