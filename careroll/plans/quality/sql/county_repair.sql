WITH coded AS (
    SELECT *, coalesce(area_key IN (SELECT area_key FROM counties), false) AS placed,
           trim(split_part(zip, '-', 1), ' ') AS code
    FROM facilities
), votes AS (
    SELECT code, area_key AS proposed_county, count(*) AS support,
           sum(count(*)) OVER (PARTITION BY code)::BIGINT AS peers
    FROM coded
    WHERE placed AND regexp_full_match(code, '[0-9]+')
    GROUP BY code, area_key
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY support DESC, area_key) = 1
)
SELECT facility_id, county_name, proposed_county,
       coalesce(support, 0) AS support_count, coalesce(peers, 0) AS peer_count
FROM coded LEFT JOIN votes USING (code)
WHERE NOT placed
