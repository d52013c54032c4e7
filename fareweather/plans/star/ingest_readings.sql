-- uses: csv_typed_scan
SELECT *, month(date)::INT AS month, day(date)::INT AS day
FROM (
    SELECT * REPLACE (CASE WHEN regexp_full_match(date, '\d\d?/\d\d?/\d{4}')
                            AND date NOT LIKE '%/0000'
                           THEN try_strptime(date, '%m/%d/%Y') END AS date)
    FROM csv_typed_scan
)
