SELECT * FROM clean_facilities WHERE county IS NOT NULL
