SELECT s.*, CASE WHEN previous_date IS NOT NULL
                 THEN s.total_facilities - coalesce(p.total_facilities, 0) END AS total_change
FROM summaries s
JOIN calendar USING (snapshot_date)
LEFT JOIN summaries p ON p.snapshot_date = previous_date AND p.county = s.county
                     AND p.facility_type IS NOT DISTINCT FROM s.facility_type
