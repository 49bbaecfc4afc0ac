SELECT facility_id,
       CASE WHEN regexp_full_match(zip, ' *[0-9]{4,5}(-[0-9]{4})? *')
            THEN nullif(lpad(split_part(trim(zip), '-', 1), 5, '0'), '00000') END AS zip5,
       CASE WHEN len(dialled) = 10 OR (len(dialled) = 11 AND dialled LIKE '1%')
            THEN nullif(right(dialled, 10), '0000000000') END AS phone10,
       CASE WHEN regexp_full_match(npi, ' *[0-9]{10}(\.0)? *')
            THEN nullif(left(trim(npi), 10), '0000000000') END AS npi10,
       (list_count([zip, phone, npi]) - list_count([zip5, phone10, npi10]))::INT AS invalid_count
FROM (SELECT *, regexp_replace(split_part(replace(phone, 'X', 'x'), 'x', 1), '[^0-9]', '', 'g')
                    AS dialled
      FROM facilities)
