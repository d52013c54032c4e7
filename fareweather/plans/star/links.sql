-- uses: dim_location
SELECT DISTINCT location_id, nta_code FROM dim_location WHERE nta_code IS NOT NULL
