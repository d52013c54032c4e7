-- uses: dim_time
SELECT 'row_count' AS check_name, 'times' AS table_name, count(*) AS observed,
       744::BIGINT AS expected, count(*) = 744 AS passed
FROM dim_time
