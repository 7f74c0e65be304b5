SELECT taxi_type,
    if(starts_inside, if(ends_inside, 'inside', 'leaving'), if(ends_inside, 'entering', 'outside')) AS flow,
    count(*) FILTER (year = 2024) AS trips_2024, count(*) FILTER (year = 2025) AS trips_2025,
    100 * (trips_2025 - trips_2024) / nullif(trips_2024, 0) AS percent_change
FROM clean
WHERE year IN (2024, 2025)
    AND lower(taxi_type) || strftime(month, '_tripdata_2024-%m.parquet') IN (SELECT filename FROM landed_files)
    AND lower(taxi_type) || strftime(month, '_tripdata_2025-%m.parquet') IN (SELECT filename FROM landed_files)
GROUP BY taxi_type, flow
