-- uses: export_rows
SELECT file_name, row_index,
       CASE WHEN json_type(element) = 'ARRAY' THEN json_array_length(element)::INT END AS fields,
       element ->> '$[12]' AS nta_code
FROM export_rows
