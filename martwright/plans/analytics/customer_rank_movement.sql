WITH ranks AS (SELECT *, year * 4 + quarter[2]::INTEGER AS period FROM ranked_quarters)
SELECT r.quarter, r.year, r.customer_id, r.total, r.customer_rank,
       earlier.customer_rank - r.customer_rank AS places_gained
FROM ranks r
LEFT JOIN ranks earlier ON earlier.customer_id = r.customer_id AND earlier.period = r.period - 1
