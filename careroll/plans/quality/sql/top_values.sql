SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name, column_name
                          ORDER BY value_count DESC, column_value)::INT AS value_rank,
       column_value, value_count
FROM key_value_counts
QUALIFY value_rank <= 5
