SELECT taxi_type, pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare, tip_amount, total_amount,
    congestion_surcharge, source_file,
    CASE WHEN year IS NULL THEN 'no_pickup' WHEN year < 2023 THEN 'before_2023' ELSE 'undecided' END AS reason
FROM trips WHERE year IS NULL OR year < 2023 OR is_ghost IS NULL
