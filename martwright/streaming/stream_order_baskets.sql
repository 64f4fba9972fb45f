WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY customer_id ORDER BY sent_at)
                  + INTERVAL 30 MINUTE AS opens
    FROM feed_lines JOIN mart_product USING (product_id)
    WHERE customer_id IS NOT NULL AND quantity_ordered IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY sent_at) AS basket
    FROM marked
)
SELECT customer_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(*) AS line_count,
       sum(quantity_ordered * product_unit_price::DECIMAL(38, 4))::DOUBLE AS total
FROM numbered
GROUP BY customer_id, basket
