-- uses: zone_names, ingest_ntas
SELECT nta_name, location_id, zone.boro_name AS zone_boro_name, nta_code,
       nta.boro_name AS nta_boro_name
FROM zone_names AS zone JOIN ingest_ntas AS nta USING (nta_name)
