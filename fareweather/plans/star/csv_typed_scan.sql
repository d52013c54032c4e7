-- uses: line_cells
SELECT cells[1] AS sensor_id, doubles[2] AS air_temp, cells[3] AS date, ints[4] AS hour,
       doubles[5] AS latitude, doubles[6] AS longitude, ints[7] AS year, cells[8] AS install_type,
       cells[9] AS boro_name, cells[10] AS nta_code
FROM line_cells
WHERE source = 'readings' AND NOT blank
