WITH RECURSIVE folded AS (
    SELECT customer_id, country_id, lower(COLUMNS(['first_name', 'last_name', 'city', 'address']))
    FROM mart_customer
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM folded a JOIN folded b USING (country_id, first_name, last_name)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM folded a JOIN folded b USING (country_id, city, address)
    WHERE address <> ''
),
reached AS (
    FROM links
    UNION
    SELECT reached.one, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(sold) OVER (PARTITION BY group_id), 0)::DOUBLE AS group_total
FROM (SELECT one AS customer_id, min(other) AS group_id FROM reached GROUP BY ALL)
LEFT JOIN (SELECT customer_id, sum(amount) AS sold FROM priced_lines GROUP BY ALL)
    USING (customer_id)
