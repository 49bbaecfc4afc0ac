WITH texts AS (
    SELECT facility_id, zip,
           trim(regexp_replace(upper(facname || ' ' || address), '[^A-Z0-9]+', ' ', 'g')) AS line,
           list_distinct(list_transform(range(1, len(line) - 1), lambda i: line[i:i + 2])) AS grams
    FROM facilities
)
SELECT a.facility_id AS id_a, b.facility_id AS id_b,
       len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM texts a JOIN texts b USING (zip)
WHERE a.facility_id < b.facility_id AND len(a.line) >= 3 AND len(b.line) >= 3 AND similarity >= 0.7
