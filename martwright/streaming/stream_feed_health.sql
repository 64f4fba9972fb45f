SELECT date_trunc('hour', sent_at) AS hour_start, sum(deliveries)::BIGINT AS deliveries,
       count(*) AS line_count,
       count(*) FILTER (
           customer_id IS NULL OR product_id IS NULL OR order_date IS NULL
           OR quantity_ordered IS NULL
       ) AS incomplete_lines,
       count(*) FILTER (order_date < sent_at::DATE - 7) AS late_lines,
       count(*) FILTER (order_date > sent_at::DATE) AS future_lines
FROM feed_lines
GROUP BY 1
