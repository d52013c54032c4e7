-- uses: fact_trips
SELECT * EXCLUDE (pu_hour_start, do_hour_start) FROM fact_trips
