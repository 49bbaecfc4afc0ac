SELECT county, total_facilities, area_rank,
       ((total_facilities * 20000 + everyone) // (2 * everyone)) / 100 AS share_pct,
       ((so_far * 20000 + everyone) // (2 * everyone)) / 100 AS cumulative_pct,
       type_count,
       (SELECT facility_type FROM current_summary s
        WHERE s.county = c.county AND facility_type IS NOT NULL
        ORDER BY s.total_facilities DESC, facility_type LIMIT 1) AS leading_type
FROM (
    SELECT county, count(*) AS total_facilities, count(DISTINCT facility_type) AS type_count,
           row_number() OVER (ORDER BY count(*) DESC, county)::INT AS area_rank,
           sum(count(*)) OVER (ORDER BY count(*) DESC, county) AS so_far,
           sum(count(*)) OVER () AS everyone
    FROM facilities
    WHERE county IS NOT NULL
    GROUP BY county
) c
