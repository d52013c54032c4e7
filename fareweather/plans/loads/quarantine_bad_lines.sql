-- uses: line_cells, trip_line_cells
WITH examined AS (
    SELECT * EXCLUDE (times), 17 AS width,
           list_count(list_select(cells, [1, 4, 5, 6, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17]))
           > list_count(list_select(longs, [1, 6, 8, 9])) + list_count(list_select(ints, [4, 10]))
           + list_count(list_select(doubles, [5, 11, 12, 13, 14, 15, 16, 17])) AS bad_number,
           list_count(times) < 2 AS bad_time
    FROM trip_line_cells
    UNION ALL
    SELECT *, 10,
           list_count(list_select(cells, [2, 4, 5, 6, 7]))
           > list_count(list_select(ints, [4, 7])) + list_count(list_select(doubles, [2, 5, 6])),
           (regexp_full_match(cells[3], '\d\d?/\d\d?/\d{4}') AND ints[4] BETWEEN 0 AND 23
            AND year(try_strptime(cells[3], '%m/%d/%Y')) > 0) IS NOT TRUE
    FROM line_cells
    WHERE source = 'readings'
)
SELECT source, file_name, line_no,
       CASE WHEN blank THEN 'blank'
            WHEN len(cells) <> width THEN 'cell_count'
            WHEN list_count(cells) = 0 THEN 'all_empty'
            WHEN bad_number THEN 'bad_number'
            WHEN bad_time THEN 'bad_time' END AS reason,
       line
FROM examined
WHERE reason IS NOT NULL
