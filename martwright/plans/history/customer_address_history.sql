WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY file_name, line_no) AS place,
           row_number()
               OVER (PARTITION BY name, address, city, country ORDER BY file_name, line_no) AS visit
    FROM records
)
SELECT name, row_number() OVER (PARTITION BY name ORDER BY min(place)) AS version_no,
       address, city, country, arg_min(file_name, place) AS first_file_name,
       arg_min(line_no, place) AS first_line_no, count(*) AS record_count,
       min(place) = max(min(place)) OVER (PARTITION BY name) AS is_current
FROM placed
GROUP BY name, address, city, country, place - visit
