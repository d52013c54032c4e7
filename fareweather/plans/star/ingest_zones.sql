-- uses: line_cells
SELECT longs[1] AS location_id, cells[2] AS boro_name,
       unnest(string_split(cells[3], '/')) AS nta_name, cells[4] AS service_zone
FROM line_cells
WHERE source = 'zones'
