SELECT period, count(*) AS trips, avg(trip_distance) AS avg_distance, avg(fare) AS avg_fare,
    avg(total_amount) AS avg_total, avg(congestion_surcharge) AS avg_surcharge
FROM trips GROUP BY period
