SELECT product_name, applied_price, count(*) AS purchases,
       count(*) FILTER (price <> applied_price) AS repriced,
       sum(quantity_ordered * price::DECIMAL(38, 4))::DOUBLE AS listed_total,
       sum(quantity_ordered * (applied_price::DECIMAL(38, 4) - price))::DOUBLE AS overstatement
FROM valid_purchases
JOIN (
    SELECT product_name, max(product_unit_price) AS applied_price FROM loaded_product GROUP BY ALL
) USING (product_name)
WHERE product_category IS NOT NULL AND price IS NOT NULL
GROUP BY product_name, applied_price
HAVING repriced > 0
