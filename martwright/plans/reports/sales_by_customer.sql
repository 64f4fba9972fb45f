SELECT display_name AS name, round(sum(amount), 2)::DOUBLE AS total
FROM customer_lines
GROUP BY customer_id, display_name
ORDER BY total DESC, display_name
