SELECT window_start, count(*) AS trips, avg(avg_speed_mph) AS avg_speed
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTES, pickup_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        avg_speed_mph
    FROM zone_speeds
)
GROUP BY ALL
