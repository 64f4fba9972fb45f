SELECT order_id, price_date, coalesce(d.unit_price, product_unit_price) AS unit_price,
       (quantity_ordered * coalesce(d.unit_price, product_unit_price)::DECIMAL(38, 4))::DOUBLE
           AS total
FROM (
    FROM feed_lines JOIN mart_product USING (product_id)
    WHERE order_date IS NOT NULL AND quantity_ordered IS NOT NULL
) f
ASOF LEFT JOIN day_prices d ON f.product_name = d.product_name AND f.order_date >= d.price_date
