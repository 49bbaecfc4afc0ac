SELECT * FROM key_value_counts
