SELECT taxi_type, pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare, tip_amount, total_amount,
    congestion_surcharge, duration_minutes, avg_speed_mph
FROM entries
