SELECT earlier.license_status AS from_status, later.license_status AS to_status,
       later IS NULL AS delisted, count(*) AS transition_count,
       ((transition_count * 20000 + alike) // (2 * alike)) / 100 AS share_pct
FROM (SELECT *, count(*) OVER (PARTITION BY earlier.license_status) AS alike
      FROM steps WHERE earlier IS NOT NULL)
GROUP BY 1, 2, 3, alike
