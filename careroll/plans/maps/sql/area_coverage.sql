SELECT count(DISTINCT area_key) AS data_counties,
       count(DISTINCT area_key) FILTER (NOT placed) AS unmatched_counties,
       (SELECT count(*) FROM counties) AS boundaries,
       (SELECT count(*) FROM counted_counties WHERE total_facilities > 0) AS areas_with_data,
       count(*) FILTER (placed) AS mapped_facilities,
       count(*) FILTER (NOT placed) AS unmapped_facilities
FROM (SELECT *, coalesce(area_key IN (SELECT area_key FROM counties), false) AS placed
      FROM facilities WHERE county IS NOT NULL)
