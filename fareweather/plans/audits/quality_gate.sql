-- uses: check_row_count, check_no_missing
SELECT * FROM check_row_count UNION ALL SELECT * FROM check_no_missing
