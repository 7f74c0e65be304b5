SELECT taxi_type, pickup_loc, sum(weight) AS trips, coalesce(sum(weight * total_amount), 0) AS revenue,
    coalesce(sum(weight * congestion_surcharge), 0) AS congestion_revenue
FROM (SELECT *, if(period = '2023-12', 0.3, 0.7)::DOUBLE AS weight FROM trips)
WHERE regexp_full_match(source_file, '(yellow|green)_tripdata_202[34]-12\.parquet') AND (FROM december)
GROUP BY ALL
