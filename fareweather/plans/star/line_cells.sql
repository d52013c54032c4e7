-- Every archived line after a header, with its cells as text and as each kind of number.
SELECT *,
       trim(line, ' ') = '' AS blank,
       list_transform(cells, lambda cell: CASE WHEN regexp_full_match(cell, '[+-]?\d+')
           THEN try_cast(cell AS INTEGER) END) AS ints,
       list_transform(cells, lambda cell: CASE WHEN regexp_full_match(cell, '[+-]?\d+')
           THEN try_cast(cell AS BIGINT) END) AS longs,
       list_transform(cells, lambda cell: CASE
           WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
                AND NOT isinf(try_cast(cell AS DOUBLE))
           THEN try_cast(cell AS DOUBLE) END) AS doubles
FROM (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
    ) AS cells
    FROM (
        SELECT 'trips' AS source, * FROM trip_file_lines
        UNION ALL SELECT 'readings', * FROM reading_file_lines
        UNION ALL SELECT 'zones', * FROM zone_file_lines
    )
    WHERE line_no > 1
)
