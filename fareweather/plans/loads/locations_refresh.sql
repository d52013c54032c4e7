-- uses: line_cells, ingest_ntas, dim_location
WITH edition AS (
    SELECT longs[1] AS location_id, cells
    FROM line_cells
    WHERE source = 'zones' AND longs[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY longs[1] ORDER BY file_name DESC, line_no DESC) = 1
), later AS (
    SELECT DISTINCT location_id, nta_code, nta_name, cells[2] AS boro_name,
           cells[4] AS service_zone, true AS present
    FROM (SELECT *, unnest(string_split(cells[3], '/')) AS nta_name FROM edition)
    JOIN ingest_ntas USING (nta_name)
    WHERE nta_code IS NOT NULL
), earlier AS (
    SELECT DISTINCT *, true AS present FROM dim_location WHERE nta_code IS NOT NULL
)
SELECT location_id, nta_code, nta_name,
       if(later.present, later.boro_name, earlier.boro_name) AS boro_name,
       if(later.present, later.service_zone, earlier.service_zone) AS service_zone,
       CASE WHEN earlier.present IS NULL THEN 'inserted'
            WHEN later.present IS NULL THEN 'deleted'
            WHEN earlier.boro_name IS DISTINCT FROM later.boro_name
              OR earlier.service_zone IS DISTINCT FROM later.service_zone THEN 'updated'
            ELSE 'unchanged' END AS change
FROM earlier FULL JOIN later USING (location_id, nta_code, nta_name)
