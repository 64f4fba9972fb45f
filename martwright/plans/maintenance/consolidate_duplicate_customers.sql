WITH RECURSIVE links AS (
    SELECT a.customer_id, b.customer_id AS other_id
    FROM named_customers a JOIN named_customers b USING (country_id, city, address),
    -- DuckDB counts edits in bytes, so each pair is first respelled with one byte per code point.
    LATERAL (
        SELECT string_split(lower(a.name), '') AS one, string_split(lower(b.name), '') AS other,
               list_distinct(one || other) AS alphabet,
               levenshtein(
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN one IF c <> ''], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN other IF c <> ''], '')
               ) AS edits
    )
    WHERE city <> '' AND address <> '' AND edits <= 2
),
reached(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM mart_customer
    UNION
    SELECT r.customer_id, l.other_id FROM reached r JOIN links l ON r.other_id = l.customer_id
)
SELECT customer_id, kept_customer_id, coalesce(n, 0) AS lines_before,
       if(customer_id = kept_customer_id,
          sum(coalesce(n, 0)) OVER (PARTITION BY kept_customer_id), 0)::BIGINT AS lines_after
FROM (SELECT customer_id, max(other_id) AS kept_customer_id FROM reached GROUP BY ALL)
LEFT JOIN (SELECT customer_id, count(*) AS n FROM mart_order_detail GROUP BY ALL)
    USING (customer_id)
