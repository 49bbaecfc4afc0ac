SELECT county, count(*) AS total FROM current_staged WHERE county IS NOT NULL GROUP BY 1
