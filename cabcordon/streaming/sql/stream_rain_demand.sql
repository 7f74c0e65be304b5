SELECT trip_date, taxi_type, coalesce(precipitation > 0, false)::INT AS rainy, count(*) AS trip_count
FROM clean LEFT JOIN daily_weather USING (trip_date) GROUP BY ALL
