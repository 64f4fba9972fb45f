SELECT quarter, year, customer_id, total FROM ranked_quarters
ORDER BY year, quarter, customer_id
