WITH RECURSIVE links AS (
    SELECT facid, first(successor_facid ORDER BY effective_date DESC NULLS LAST, successor_facid)
                      AS successor
    FROM across_time
    WHERE successor_facid <> facid
    GROUP BY facid
), reached AS (
    SELECT facid AS facility_id, facid FROM across_time WHERE facid IS NOT NULL
    UNION
    SELECT facility_id, successor FROM reached JOIN links USING (facid)
)
SELECT facility_id, current_id, CASE WHEN current_id IS NOT NULL THEN followed END AS hops,
       current_id IS NULL AS in_loop,
       coalesce(current_id IN (SELECT facid FROM current_rows), false) AS is_listed
FROM (
    SELECT facility_id, max(facid) FILTER (successor IS NULL) AS current_id,
           count(successor)::INT AS followed
    FROM reached LEFT JOIN links USING (facid)
    GROUP BY 1
)
