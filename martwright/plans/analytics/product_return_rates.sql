SELECT product_id, product_name,
       coalesce(sum(quantity_ordered) FILTER (quantity_ordered > 0), 0)::BIGINT AS units_sold,
       (-sum(quantity_ordered) FILTER (quantity_ordered < 0))::BIGINT AS units_returned,
       units_returned / nullif(units_sold, 0) AS return_rate,
       (-sum(amount) FILTER (quantity_ordered < 0))::DOUBLE AS refunded
FROM priced_lines
GROUP BY product_id, product_name
HAVING min(quantity_ordered) < 0
