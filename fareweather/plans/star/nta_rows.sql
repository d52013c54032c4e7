-- uses: export_rows
SELECT element ->> '$[11]' AS boro_name, element ->> '$[12]' AS nta_code,
       element ->> '$[13]' AS nta_name
FROM export_rows
