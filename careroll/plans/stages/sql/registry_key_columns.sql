SELECT fac_type_code, county_name, licensed_certified FROM facility_locations
