SELECT taxi_type, pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare, tip_amount, total_amount,
    congestion_surcharge,
    count(*) AS copies, count(DISTINCT source_file) AS files, min(source_file) AS first_file
FROM trips GROUP BY ALL HAVING copies > 1
