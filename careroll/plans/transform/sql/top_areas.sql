SELECT county, count(*) AS total, row_number() OVER (ORDER BY total DESC, county)::INT AS area_rank
FROM facilities
WHERE county IS NOT NULL
GROUP BY county
QUALIFY area_rank <= 10
