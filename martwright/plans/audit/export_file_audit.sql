WITH measured AS (
    SELECT file_name, line_no, [len(string_split(f, ';')) FOR f IN fields[6:11]] AS sizes,
           row_number() OVER (PARTITION BY stripped ORDER BY file_name, line_no) AS copy
    FROM records
)
SELECT file_name,
       count(*) FILTER (line_no > 1) AS line_count,
       count(*) FILTER (line_no > 1 AND stripped = '') AS blank_lines,
       count(*) FILTER (line_no > 1 AND stripped <> '' AND copy IS NULL) AS short_lines,
       count(copy) AS record_count,
       count(copy) FILTER (len(fields) > 11) AS extra_field_records,
       count(*) FILTER (list_min(sizes) <> list_max(sizes)) AS ragged_records,
       count(*) FILTER (copy > 1) AS repeated_records,
       coalesce(max(list_max(sizes)), 0) AS longest_list
FROM split_lines LEFT JOIN measured USING (file_name, line_no)
GROUP BY file_name
