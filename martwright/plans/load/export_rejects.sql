SELECT file_name, line_no, 0::BIGINT AS position, 'short_line' AS reason
FROM split_lines WHERE line_no > 1 AND stripped <> '' AND len(fields) < 11
UNION ALL
SELECT file_name, line_no, position, 'bad_price' FROM listings WHERE price IS NULL
UNION ALL
SELECT file_name, line_no, position, 'unknown_category'
FROM listings ANTI JOIN category_pairs USING (product_category)
UNION ALL
SELECT file_name, line_no, position, 'bad_quantity' FROM purchases WHERE quantity_ordered IS NULL
UNION ALL
SELECT file_name, line_no, position, 'bad_date' FROM purchases WHERE order_date IS NULL
UNION ALL
SELECT file_name, line_no, position, 'unknown_product'
FROM purchases ANTI JOIN loaded_product USING (product_name)
