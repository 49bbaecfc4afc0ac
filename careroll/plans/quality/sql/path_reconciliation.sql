SELECT s.county, s.facility_type, count(*) AS mart_total,
       count(*) FILTER (s.licensed_certified = 'LICENSED') AS mart_licensed,
       count(f.facid) AS clean_total,
       count(*) FILTER (f.licensed) AS clean_licensed,
       count(*) FILTER (f.licensed AND s.licensed_certified <> 'LICENSED') AS case_only,
       mart_total = clean_total AND mart_licensed = clean_licensed AS agrees
FROM current_staged s LEFT JOIN facilities f USING (src_row)
WHERE s.county IS NOT NULL
GROUP BY 1, 2
