SELECT region, max(region_id) AS region_id FROM mart_region GROUP BY ALL
