-- uses: derive_columns
SELECT * EXCLUDE (file_month, month, pu_day, do_day, pu_hour, do_hour), count(*) AS copies,
       min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM derive_columns
WHERE pu_date IS NOT NULL AND do_date IS NOT NULL
GROUP BY ALL
HAVING copies > 1
