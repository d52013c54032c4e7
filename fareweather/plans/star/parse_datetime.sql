-- uses: parsed_trips
SELECT pu_date, pu_time, do_date, do_time, minutes FROM parsed_trips
