SELECT *, concat_ws(',',
    if(sensor_id IS NULL, 'sensor_id', NULL),
    if(isnan(air_temp) IS NOT FALSE, 'air_temp', NULL),
    if(date IS NULL, 'date', NULL),
    if(hour IS NULL, 'hour', NULL),
    if(isnan(latitude) IS NOT FALSE, 'latitude', NULL),
    if(isnan(longitude) IS NOT FALSE, 'longitude', NULL),
    if(year IS NULL, 'year', NULL),
    if(install_type IS NULL, 'install_type', NULL),
    if(boro_name IS NULL, 'boro_name', NULL),
    if(nta_code IS NULL, 'nta_code', NULL)
) AS missing_columns
FROM sensor_readings
WHERE missing_columns <> ''
