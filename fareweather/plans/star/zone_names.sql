SELECT * REPLACE (unnest(string_split(nta_name, '/')) AS nta_name) FROM taxi_zones
