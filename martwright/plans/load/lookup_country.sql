SELECT country, max(country_id) AS country_id FROM mart_country GROUP BY ALL
