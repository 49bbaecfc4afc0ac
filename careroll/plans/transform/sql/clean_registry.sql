SELECT *, '2024-02-01T00:00:00.123456' AS processed_at FROM clean_facilities
