SELECT * FROM facility_locations SEMI JOIN listings USING (src_row)
