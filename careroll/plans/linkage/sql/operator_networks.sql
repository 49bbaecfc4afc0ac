WITH RECURSIVE numbers AS (
    FROM (SELECT facility_id AS member, unnest(['phone', 'provider']) AS kind,
                 regexp_replace(unnest([phone, npi]), '[^0-9]', '', 'g') AS number
          FROM facilities)
    WHERE len(number) = 10 AND number <> '0000000000'
), reached AS (
    SELECT facility_id, facility_id AS member FROM facilities
    UNION
    SELECT facility_id, other.member
    FROM reached JOIN numbers USING (member) JOIN numbers other USING (kind, number)
)
SELECT r.facility_id, min(member) AS network_id, count(*) AS network_size,
       count(*) FILTER (licensed) AS network_licensed
FROM reached r JOIN facilities f ON f.facility_id = member
GROUP BY 1
