-- uses: zone_hour_demand_weather
SELECT * FROM zone_hour_demand_weather
WHERE readings > 0 AND date_trunc('month', hour_start) = DATE '2018-07-01'
