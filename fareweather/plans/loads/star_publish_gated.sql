-- uses: file_star_rows
SELECT table_name, built_rows, quarantined_rows,
       if(published, built_rows - quarantined_rows, 0) AS published_rows, published
FROM (
    SELECT table_name, count(missing) AS built_rows,
           count(*) FILTER (missing > 0) AS quarantined_rows,
           bool_or(table_name = 'times' AND count(missing) = 744) OVER () AS published
    FROM file_star_rows
    GROUP BY table_name
)
