SELECT *, coalesce((total_facilities - min(total_facilities) OVER ())
           / nullif(max(total_facilities) OVER () - min(total_facilities) OVER (), 0), 0) AS shade,
       row_number() OVER (ORDER BY total_facilities DESC, line_id) <= 10 AS is_labeled
FROM (
    SELECT line_id, area_name, count(facid) AS total_facilities,
           count(*) FILTER (licensed) AS licensed_count
    FROM places
    LEFT JOIN facilities
      ON lower(regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
       = lower(regexp_replace(area_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
    WHERE statefp = '06' AND polygons IS NOT NULL
    GROUP BY 1, 2
)
