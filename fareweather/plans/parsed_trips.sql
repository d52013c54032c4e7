-- Delivered trips with both times parsed, their hours and their duration.
SELECT *,
       date_trunc('hour', pu_time) AS pu_hour_start,
       date_trunc('hour', do_time) AS do_hour_start,
       date_diff('minute', pu_time, do_time) AS minutes
FROM (
    SELECT * EXCLUDE (parsed), parsed[1] AS pu_time, parsed[2] AS do_time
    FROM (
        SELECT *, list_transform([pu_date, do_date], lambda text: CASE
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
             AND text NOT LIKE '%/0000 %'
            THEN date_trunc('minute', try_strptime(text, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']))
        END) AS parsed
        FROM taxi_trips
    )
)
