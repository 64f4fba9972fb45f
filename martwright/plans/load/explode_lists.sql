SELECT file_name, line_no, position, product_name, quantity_text, date_text FROM purchases
