SELECT fields[1] AS name, first_name, last_name, count(*) AS record_count
FROM records
GROUP BY 1, 2, 3
