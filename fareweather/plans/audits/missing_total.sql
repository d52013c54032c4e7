-- uses: derive_columns, parsed_readings, zone_names, ingest_ntas
WITH cells AS (
    SELECT 'trips' AS table_name, [pu_date::TEXT, do_date::TEXT, store_and_fwd_flag] AS texts,
           [vendor_id, passenger_count, trip_distance, ratecode_id, pu_location_id, do_location_id,
            payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, total_amount, month, pu_day, do_day, pu_hour, do_hour] AS numbers
    FROM derive_columns
    UNION ALL
    SELECT 'readings', [sensor_id, midnight::TEXT, install_type, boro_name, nta_code],
           [air_temp, hour, latitude, longitude, year, month(midnight), day(midnight)]
    FROM parsed_readings
    UNION ALL SELECT 'zones', [boro_name, service_zone], [] FROM zone_names
    UNION ALL SELECT 'ntas', [boro_name, nta_code], [] FROM ingest_ntas
)
SELECT table_name, count(texts) AS row_count,
       coalesce(sum(
           len(list_filter(texts, lambda cell: cell IS NULL))
           + len(list_filter(numbers, lambda cell: cell IS NULL OR isnan(cell)))
       ), 0)::BIGINT AS missing_cells
FROM (VALUES ('trips'), ('readings'), ('zones'), ('ntas')) AS names (table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
