SELECT display_name AS name, round(sum(amount), 2)::DOUBLE AS total
FROM customer_lines
WHERE customer_lines.name = 'Zorvane O''Quillomar'
GROUP BY customer_id, display_name
