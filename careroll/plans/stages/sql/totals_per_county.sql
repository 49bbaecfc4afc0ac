SELECT county, count(*) AS total FROM facilities WHERE county IS NOT NULL GROUP BY 1
