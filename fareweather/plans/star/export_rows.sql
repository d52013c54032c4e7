-- The elements of the data array of each valid neighbourhood file.
SELECT file_name, (generate_subscripts(elements, 1) - 1)::INT AS row_index,
       unnest(elements) AS element
FROM (
    SELECT file_name, json_extract(if(json_valid(body), body, NULL), '$.data[*]') AS elements
    FROM nta_files
)
