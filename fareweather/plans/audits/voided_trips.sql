-- uses: parsed_trips
WITH billed AS (
    SELECT vendor_id, total_amount, [vendor_id, pu_location_id, do_location_id]::TEXT AS ids,
           pu_time, do_time,
           row_number() OVER (PARTITION BY ids, pu_time, do_time, total_amount) AS nth
    FROM parsed_trips
    WHERE minutes IS NOT NULL AND isfinite(total_amount)
), voids AS (
    SELECT vendor_id, -total_amount AS amount,
           (ids, pu_time, do_time, nth, -total_amount)
               IN (SELECT (ids, pu_time, do_time, nth, total_amount) FROM billed) AS paired
    FROM billed
    WHERE total_amount < 0
)
SELECT vendor_id, count(*) FILTER (paired) AS cancelled_trips,
       sum(if(paired, amount, 0)) AS cancelled_amount,
       count(*) FILTER (NOT paired) AS unmatched_voids,
       sum(if(paired, 0, amount)) AS unmatched_amount
FROM voids
GROUP BY vendor_id
