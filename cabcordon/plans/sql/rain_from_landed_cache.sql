SELECT trip_date,
    if(weather_source = 'cache', coalesce(precipitation > 0, false)::INT, rainy) AS rainy, trip_count, weather_source
FROM (
    SELECT *, CASE
        WHEN 'daily_weather.parquet' IN (SELECT filename FROM landed_files) THEN 'cache'
        WHEN 'central' IN (SELECT site FROM valid_answers) THEN 'response'
        ELSE 'none'
    END AS weather_source
    FROM ${rain_demand}
)
LEFT JOIN daily_weather USING (trip_date)
