-- uses: nta_rows
SELECT boro_name, nta_code, unnest(string_split(nta_name, '-')) AS nta_name FROM nta_rows
