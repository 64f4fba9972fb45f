SELECT a.customer_id, b.customer_id AS other_customer_id, edits AS distance,
       a.address = b.address AND a.address <> '' AS same_address
FROM named_customers a JOIN named_customers b USING (country_id, city),
-- DuckDB counts edits in bytes, so each pair is first respelled with one byte per code point.
LATERAL (
    SELECT string_split(lower(a.name), '') AS one, string_split(lower(b.name), '') AS other,
           list_distinct(one || other) AS alphabet,
           levenshtein(
               array_to_string([chr(list_position(alphabet, c)) FOR c IN one IF c <> ''], ''),
               array_to_string([chr(list_position(alphabet, c)) FOR c IN other IF c <> ''], '')
           ) AS edits
)
WHERE city <> '' AND a.customer_id < b.customer_id AND edits <= 2
