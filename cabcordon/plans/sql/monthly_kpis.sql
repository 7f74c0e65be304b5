SELECT month, count(*) AS total_trips, sum(total_amount) AS total_revenue,
    sum(congestion_surcharge) AS congestion_revenue, avg(trip_distance) AS avg_distance,
    avg(duration_minutes) AS avg_duration_minutes
FROM clean GROUP BY month
