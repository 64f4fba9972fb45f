-- New ids are in name order when all lines arrive in one batch.
SELECT name,
       coalesce(
           customer_id,
           (SELECT coalesce(max(customer_id), 0) FROM mart_customer)
               + row_number() OVER (PARTITION BY customer_id ORDER BY name)
       ) AS customer_id,
       customer_id IS NULL AS is_new, record_count
FROM (SELECT name, count(*) AS record_count FROM records GROUP BY ALL)
LEFT JOIN customer_ids USING (name)
