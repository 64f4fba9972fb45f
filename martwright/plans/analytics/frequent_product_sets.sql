WITH RECURSIVE counted AS (
    SELECT *, (SELECT count(DISTINCT (customer_id, order_date)) FROM basket_products) AS n
    FROM basket_products
),
frequent AS (
    SELECT *, greatest(5, (n + 999) // 1000) AS threshold
    FROM counted
    QUALIFY count(*) OVER (PARTITION BY product_id) >= threshold
),
occurrences AS (
    SELECT customer_id, order_date, [product_id] AS product_ids, n FROM frequent
    UNION ALL
    SELECT customer_id, order_date, product_ids || [product_id], f.n
    FROM occurrences JOIN frequent f USING (customer_id, order_date)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= threshold
)
SELECT product_ids, len(product_ids) AS set_size, count(*) AS baskets, count(*) / n AS support
FROM occurrences
WHERE len(product_ids) >= 3
GROUP BY product_ids, n
