SELECT zoom::INT AS zoom,
       least(floor(2 ^ zoom * (longitude + 180) / 360), 2 ^ zoom - 1)::INT AS tile_x,
       floor(2 ^ zoom * (1 - asinh(tan(latitude * pi() / 180)) / pi()) / 2)::INT AS tile_y,
       count(*) AS total_facilities, count(*) FILTER (licensed) AS licensed_count,
       avg(longitude) AS marker_x, avg(latitude) AS marker_y
FROM facilities, range(15) zooms (zoom)
WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -85.05 AND 85.05
GROUP BY 1, 2, 3
