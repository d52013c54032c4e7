-- uses: measured_zone_hours
WITH centred AS (
    SELECT boro_name, avg_temp - avg(avg_temp) OVER alike AS x,
           pickups - avg(pickups) OVER alike AS y, row_number() OVER alike = 1 AS opens_group,
           max(avg_temp) OVER alike - min(avg_temp) OVER alike AS span
    FROM measured_zone_hours JOIN taxi_zones USING (location_id)
    WINDOW alike AS (PARTITION BY location_id, hour(hour_start), isodow(hour_start) >= 6)
), fitted AS (
    SELECT *, CASE WHEN max(span) OVER borough >= 1e-6
                   THEN sum(x * y) OVER borough / sum(x * x) OVER borough END AS slope,
           count(*) FILTER (NOT opens_group) OVER borough - 1 AS freedom
    FROM centred
    WINDOW borough AS (PARTITION BY boro_name)
)
SELECT boro_name, count(*) AS zone_hours, max(slope) AS pickups_per_degree,
       CASE WHEN freedom > 0
            THEN sqrt(sum((y - slope * x) ** 2) / freedom / sum(x * x)) END AS std_error
FROM fitted
GROUP BY boro_name, freedom
