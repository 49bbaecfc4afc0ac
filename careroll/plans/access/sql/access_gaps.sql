WITH supply AS (
    SELECT area_key, facility_type, count(facid) AS present, count(*) FILTER (licensed) > 0 AS served
    FROM (SELECT DISTINCT area_key,
                 unnest((SELECT list(DISTINCT facility_type) FROM facilities)) AS facility_type
          FROM counties)
    LEFT JOIN facilities USING (area_key, facility_type)
    WHERE area_key IS NOT NULL AND facility_type IS NOT NULL
    GROUP BY 1, 2
)
SELECT area_key AS county, facility_type, present AS other_facilities,
       count(*) FILTER (served) OVER (PARTITION BY facility_type) AS counties_served
FROM supply
QUALIFY NOT served
