WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets,
           (SELECT count(DISTINCT (customer_id, order_date)) FROM basket_products) AS n
    FROM basket_products
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS pair_baskets,
       a.baskets AS product_baskets, b.baskets AS other_baskets,
       count(*) * a.n / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.n
HAVING count(*) >= 3 AND count(*) * 10000 >= a.n
