WITH usual AS (
    SELECT pickup_loc, dropoff_loc, count(*) AS route_trips,
        list(fare ORDER BY fare)[(count(*) + 1) // 2] AS median_fare
    FROM clean WHERE fare > 0 GROUP BY ALL
)
SELECT taxi_type, pickup_time, pickup_loc, dropoff_loc, fare, route_trips, median_fare
FROM clean JOIN usual USING (pickup_loc, dropoff_loc)
WHERE round(fare * 100) > 3 * round(median_fare * 100)
