WITH shares AS (
    SELECT snapshot_date, column_name, content, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY snapshot_date, column_name) AS total
    FROM (SELECT * EXCLUDE (src_row, received_at, latitude, longitude) FROM facility_locations)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE snapshot_date)))
    GROUP BY 1, 2, 3
), paired AS (
    SELECT c.snapshot_date, column_name, previous_date, content,
           sum(n / total) FILTER (s.snapshot_date = c.snapshot_date) AS share_now,
           sum(n / total) FILTER (s.snapshot_date = previous_date) AS share_then,
           sum(pct) FILTER (s.snapshot_date = c.snapshot_date) AS pct_now,
           sum(pct) FILTER (s.snapshot_date = previous_date) AS pct_then
    FROM calendar c
    JOIN (SELECT *, ((n * 2000 + total) // (2 * total)) / 10 AS pct FROM shares) s
      ON s.snapshot_date IN (c.snapshot_date, previous_date)
    WHERE previous_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT snapshot_date, column_name, previous_date,
       coalesce(sum(pct_now) FILTER (content IS NULL), 0) AS null_pct,
       coalesce(sum(pct_then) FILTER (content IS NULL), 0) AS previous_null_pct,
       count(content) FILTER (share_then IS NULL) AS new_values,
       sum(abs(coalesce(share_now, 0) - coalesce(share_then, 0))) / 2 AS distance
FROM paired
GROUP BY 1, 2, 3
