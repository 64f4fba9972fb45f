SELECT monthname(order_date) AS month, sum(round(amount))::DOUBLE AS total,
       row_number() OVER (ORDER BY sum(round(amount)) DESC, month(order_date)) AS total_rank
FROM priced_lines
GROUP BY monthname(order_date), month(order_date)
ORDER BY total_rank
