-- uses: file_star_rows
SELECT table_name, count(missing) AS row_count, coalesce(sum(missing), 0)::BIGINT AS missing_cells,
       sum(measure) FILTER (isfinite(measure)) AS measure_sum,
       missing_cells = 0 AND (table_name <> 'times' OR row_count = 744) AS passed
FROM file_star_rows
GROUP BY table_name
