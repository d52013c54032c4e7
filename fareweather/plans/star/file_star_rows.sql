-- uses: ingest_trips, ingest_readings, ingest_zones, ingest_ntas
-- Each row of the star built from the archived files, as its missing cells and its measure.
WITH readings AS (
    SELECT *, date + to_hours(hour) AS hour_start
    FROM ingest_readings
    WHERE hour BETWEEN 0 AND 23 AND date_trunc('month', date) = DATE '2018-07-01'
), hours AS (
    SELECT DISTINCT hour_start FROM readings
), places AS (
    SELECT location_id, zone.boro_name, nta_code, service_zone
    FROM ingest_zones AS zone JOIN ingest_ntas USING (nta_name)
), cells AS (
    SELECT 'times' AS table_name, []::TEXT[] AS texts, []::DOUBLE[] AS numbers, NULL AS measure
    FROM hours
    UNION ALL
    SELECT 'locations', [boro_name, nta_code, service_zone], [location_id], NULL FROM places
    UNION ALL
    SELECT 'trips', [],
           [vendor_id, passenger_count, trip_distance, pu_location_id, do_location_id, payment_type,
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            total_amount],
           total_amount
    FROM ingest_trips
    WHERE date_trunc('hour', pu_date) IN (FROM hours)
      AND date_trunc('hour', do_date) IN (FROM hours)
    UNION ALL
    SELECT 'temperatures', [install_type], [location_id, air_temp], air_temp
    FROM readings JOIN places USING (nta_code)
)
SELECT table_name, measure,
       len(list_filter(texts, lambda cell: cell IS NULL))
       + len(list_filter(numbers, lambda cell: cell IS NULL OR isnan(cell))) AS missing
FROM (VALUES ('times'), ('locations'), ('trips'), ('temperatures')) AS names (table_name)
LEFT JOIN cells USING (table_name)
