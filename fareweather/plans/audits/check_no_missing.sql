-- uses: missing_per_column
SELECT DISTINCT 'no_missing' AS check_name, table_name, table_missing AS observed,
       0::BIGINT AS expected, table_missing = 0 AS passed
FROM missing_per_column
