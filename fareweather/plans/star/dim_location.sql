-- uses: zone_names, ingest_ntas
SELECT location_id, zone.boro_name, nta_code, nta_name, service_zone
FROM zone_names AS zone JOIN ingest_ntas USING (nta_name)
