SELECT quarter, year, customer_id, total, customer_rank
FROM ranked_quarters
WHERE customer_rank <= 5
ORDER BY year, quarter, customer_rank, customer_id
