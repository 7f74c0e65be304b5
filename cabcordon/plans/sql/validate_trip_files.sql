SELECT taxi_type, source_file, count(*) AS raw_rows,
    count(*) FILTER (secs IS NULL) AS null_time,
    count(*) FILTER (secs <= 0) AS bad_duration,
    count(*) FILTER (pickup_loc IS NULL OR dropoff_loc IS NULL) AS null_location,
    count(*) FILTER (
        pickup_loc IS DISTINCT FROM origin.locationid OR dropoff_loc IS DISTINCT FROM destination.locationid
    ) AS unknown_location,
    count(*) FILTER (list_count([trip_distance, fare, tip_amount, total_amount]) < 4) AS null_measure,
    count(*) FILTER (trip_distance < 0 OR fare < 0 OR tip_amount < 0 OR total_amount < 0) AS negative_measure,
    count(*) FILTER (congestion_surcharge IS NULL) AS null_surcharge
FROM trips
LEFT JOIN zone_lookup origin ON pickup_loc = origin.locationid
LEFT JOIN zone_lookup destination ON dropoff_loc = destination.locationid
GROUP BY ALL
