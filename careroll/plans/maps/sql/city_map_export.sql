WITH totals AS (
    SELECT line_id, area_name, count(facility_id) AS total_facilities
    FROM places
    LEFT JOIN facilities
      ON lower(regexp_replace(area_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
       = lower(regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
    WHERE statefp = '06' AND polygons IS NOT NULL
    GROUP BY 1, 2
), shaded AS (
    SELECT *, min(total_facilities) OVER () AS low, max(total_facilities) OVER () AS high,
           4 * coalesce((total_facilities - low) / nullif(high - low, 0), 0) AS along,
           least(floor(along), 3)::INT AS stop
    FROM totals
), drawn AS (
    SELECT line_id, ring_no
    FROM (SELECT *, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM place_rings)
    GROUP BY line_id, polygon_no, ring_no
    HAVING abs(sum((b[1] - a[1]) * (b[2] + a[2]))) / 2 >= 1e-10
)
SELECT line_id, area_name, total_facilities,
       '#' || array_to_string(list_transform(
           [[255, 254, 253, 227, 128], [255, 217, 141, 26, 0], [204, 118, 60, 28, 38]],
           lambda c: printf('%02x', round(c[stop + 1] + (c[stop + 2] - c[stop + 1])
                                                      * (along - stop))::INT)), '') AS fill,
       count(*) FILTER (ring_no = 1)::INT AS polygon_count,
       count(ring_no)::INT AS ring_count
FROM shaded LEFT JOIN drawn USING (line_id)
GROUP BY 1, 2, 3, 4
