-- uses: missing_per_column
SELECT DISTINCT table_name, row_count FROM missing_per_column
