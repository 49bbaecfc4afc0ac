-- Relations that the expected results of many queries share, in DuckDB's dialect.
WITH
calendar AS (
    SELECT snapshot_date,
           lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
           lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM facility_locations)
),
current_rows AS (
    FROM facility_locations WHERE snapshot_date = (SELECT max(snapshot_date) FROM calendar)
),
current_services AS (
    FROM facility_services WHERE snapshot_date = (SELECT max(snapshot_date) FROM facility_services)
),
staged AS (
    SELECT facid AS facility_id, facname AS facility_name, fac_type_code AS facility_type,
           lower(trim(county_name, ' ')) AS county, zip AS zip_code,
           contact_phone_number AS phone, *
    FROM facility_locations
    WHERE facid IS NOT NULL
),
current_staged AS (FROM staged WHERE snapshot_date = (SELECT max(snapshot_date) FROM calendar)),
listings AS (
    SELECT *, upper(licensed_certified) AS license_status,
           coalesce(license_status = 'LICENSED', false) AS licensed,
           lower(regexp_replace(county_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS area_key,
           CASE WHEN regexp_full_match(capacity, ' *[0-9]+(\.[0-9]+)? *')
                THEN capacity::DOUBLE END AS beds
    FROM staged
    QUALIFY src_row = min(src_row) OVER (PARTITION BY snapshot_date, facid)
),
facilities AS (FROM listings WHERE snapshot_date = (SELECT max(snapshot_date) FROM calendar)),
-- Each facility of a snapshot or of the one before, with both listings as structs.
steps AS (
    SELECT snapshot_date, facility_id, earlier, later
    FROM (SELECT next_date AS snapshot_date, facility_id, l AS earlier
          FROM listings l JOIN calendar USING (snapshot_date) WHERE next_date IS NOT NULL)
    FULL JOIN (SELECT snapshot_date, facility_id, l AS later
               FROM listings l JOIN calendar USING (snapshot_date) WHERE previous_date IS NOT NULL)
    USING (snapshot_date, facility_id)
),
clean_facilities AS (
    SELECT facility_id, facility_name, facility_type, county, zip_code, city, address,
           license_status, try_cast(capacity AS FLOAT) AS capacity, phone, county_code
    FROM facilities
),
summaries AS (
    SELECT snapshot_date, county, facility_type, count(*) AS total_facilities,
           count(*) FILTER (licensed) AS licensed_count,
           ((licensed_count * 20000 + total_facilities) // (2 * total_facilities)) / 100
               AS compliance_rate_pct
    FROM listings
    WHERE county IS NOT NULL
    GROUP BY 1, 2, 3
),
current_summary AS (
    SELECT * EXCLUDE (snapshot_date) FROM summaries
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM calendar)
),
mart AS (
    SELECT county, facility_type, count(*) AS total_facilities,
           count(*) FILTER (licensed_certified = 'LICENSED') AS licensed_count,
           ((licensed_count * 20000 + total_facilities) // (2 * total_facilities)) / 100
               AS compliance_rate_pct
    FROM current_staged
    WHERE county IS NOT NULL
    GROUP BY 1, 2
),
key_value_counts AS (
    SELECT table_name, column_name, column_value, count(*) AS value_count
    FROM (
        SELECT 'facility_locations' AS table_name, fac_type_code, county_name, licensed_certified
        FROM current_rows
        UNION ALL BY NAME
        SELECT 'facility_services' AS table_name, factype, county, license_status, type_of_service
        FROM current_services
        UNION ALL BY NAME
        SELECT 'across_time' AS table_name, fac_type, county, licensestate FROM across_time
    ) UNPIVOT (column_value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    GROUP BY 1, 2, 3
),
counties AS (
    SELECT *, lower(regexp_replace(area_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS area_key
    FROM county_boundaries
    WHERE statefp = '06'
),
counted_counties AS (
    SELECT *, (SELECT count(*) FROM facilities f WHERE f.area_key = c.area_key) AS total_facilities
    FROM counties c
),
-- The edges a to b of every boundary that holds no null, with their ring's first vertex o.
boundary_edges AS (
    SELECT boundary_id, ring[1] AS o, unnest(ring) AS a, unnest(ring[2:] || ring[1:1]) AS b
    FROM (SELECT boundary_id, unnest(rings) AS ring FROM county_boundaries
          WHERE rings::VARCHAR NOT LIKE '%NULL%')
),
datasets AS (SELECT unnest(['facility_locations', 'facility_services', 'across_time']) AS dataset),
dated_files AS (
    SELECT f.*, dataset, try_strptime(file_name[-12:-5], '%Y%m%d')::DATE AS snapshot_date
    FROM snapshot_files f JOIN datasets ON regexp_full_match(file_name, dataset || '_[0-9]{8}\.csv')
    WHERE snapshot_date IS NOT NULL
),
landed_files AS (
    FROM dated_files WHERE is_complete QUALIFY file_id = min(file_id) OVER (PARTITION BY file_name)
),
newest_files AS (
    FROM landed_files QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY dataset)
),
csv_fields AS (
    SELECT file_id, record_id, generate_subscripts(written, 1)::INT AS column_position,
           unnest(list_transform(written, lambda w:
               CASE WHEN w LIKE '"%"' THEN replace(w[2:-2], '""', '"') ELSE w END)) AS field
    FROM (
        SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS written
        FROM (SELECT file_id, record_id, record_text AS line FROM snapshot_records
              UNION ALL SELECT file_id, NULL, header_line FROM snapshot_files)
        WHERE line <> ''
    )
),
headers AS (
    SELECT file_id, column_position, field AS column_name,
           translate(lower(regexp_replace(field, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')),
                     ' -()', '__') AS clean_name
    FROM csv_fields
    WHERE record_id IS NULL
),
-- One row per record and header field. In "filled" only empty fields are null.
cells AS (
    SELECT h.*, r.record_id, nullif(field, '') AS filled,
           CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A',
                                   'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND',
                                   '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN field END AS known
    FROM headers h
    JOIN snapshot_records r USING (file_id)
    LEFT JOIN csv_fields USING (file_id, record_id, column_position)
    WHERE record_text <> ''
),
-- The records of the landed registry files, as maps from tidy column name to value.
registry_records AS (
    SELECT snapshot_date, file_id IN (SELECT file_id FROM newest_files) AS is_newest, record_id,
           map(list(clean_name), list(filled)) AS filled,
           map(list(clean_name), list(known)) AS known
    FROM (FROM cells
          QUALIFY column_position = min(column_position) OVER (PARTITION BY file_id, clean_name))
    JOIN landed_files USING (file_id)
    WHERE dataset = 'facility_locations'
    GROUP BY snapshot_date, file_id, record_id
),
raw_loads AS (
    SELECT dataset, table_name, file_id, file_name,
           CASE WHEN file_id IS NULL THEN 'missing' WHEN is_flawed THEN 'failed'
                ELSE 'loaded' END AS status,
           CASE WHEN status = 'loaded' THEN coalesce(records, 0) ELSE 0 END AS rows_loaded
    FROM (VALUES ('facility_locations', 'raw_facility_locations'),
                 ('across_time', 'raw_across_time_summary')) t (dataset, table_name)
    LEFT JOIN newest_files f USING (dataset)
    LEFT JOIN (SELECT file_id, count(*) AS records FROM snapshot_records
               WHERE record_text <> '' GROUP BY 1) USING (file_id)
    LEFT JOIN (
        SELECT file_id, true AS is_flawed FROM headers
        GROUP BY 1 HAVING count(*) > count(DISTINCT nullif(clean_name, 'loaded_at'))
        UNION
        SELECT file_id, true FROM csv_fields ANTI JOIN headers USING (file_id, column_position)
    ) USING (file_id)
),
places AS (
    SELECT line_id, feature IS NOT NULL AS is_json,
           feature ->> '$.properties.STATEFP' AS statefp,
           feature ->> '$.properties.NAME' AS area_name,
           CASE WHEN NOT regexp_matches(nested, '\[[^\[,]*\]|"|null|true|false')
                     AND parsed::VARCHAR NOT LIKE '%NULL%'
                THEN parsed END AS polygons
    FROM (
        SELECT *, CASE feature ->> '$.geometry.type'
                  WHEN 'Polygon' THEN '[' || (feature -> '$.geometry.coordinates')::VARCHAR || ']'
                  WHEN 'MultiPolygon' THEN (feature -> '$.geometry.coordinates')::VARCHAR
                  END AS nested,
               try_cast(nested::JSON AS DOUBLE[][][][]) AS parsed
        FROM (SELECT line_id, CASE WHEN json_valid(feature_json) AND ltrim(feature_json) LIKE '{%'
                                   THEN feature_json END::JSON AS feature
              FROM place_features)
    )
),
place_rings AS (
    SELECT line_id, polygon_no, ring_no,
           CASE WHEN ring[1][1:2] = ring[-1][1:2] THEN ring ELSE ring || [ring[1]] END AS ring
    FROM (
        SELECT line_id, polygon_no, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring
        FROM (SELECT line_id, generate_subscripts(polygons, 1) AS polygon_no,
                     unnest(polygons) AS rings FROM places)
    )
)
