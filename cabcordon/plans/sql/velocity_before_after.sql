SELECT weekday, hour, count(*) FILTER (year = 2024) AS trips_2024, count(*) FILTER (year = 2025) AS trips_2025,
    avg(avg_speed_mph) FILTER (year = 2024) AS speed_2024, avg(avg_speed_mph) FILTER (year = 2025) AS speed_2025,
    speed_2025 - speed_2024 AS speed_change
FROM zone_speeds WHERE year IN (2024, 2025) GROUP BY weekday, hour
