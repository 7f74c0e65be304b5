SELECT 0.3::DOUBLE * count(*) FILTER (older) + 0.7::DOUBLE * count(*) FILTER (newer) AS trips,
    0.3 * avg(trip_distance) FILTER (older) + 0.7 * avg(trip_distance) FILTER (newer) AS avg_distance,
    0.3 * avg(fare) FILTER (older) + 0.7 * avg(fare) FILTER (newer) AS avg_fare,
    0.3 * avg(total_amount) FILTER (older) + 0.7 * avg(total_amount) FILTER (newer) AS avg_total,
    0.3 * avg(congestion_surcharge) FILTER (older) + 0.7 * avg(congestion_surcharge) FILTER (newer) AS avg_surcharge
FROM (
    SELECT *, period = '2023-12' AS older, period = '2024-12' AS newer FROM trips
    WHERE regexp_full_match(source_file, '(yellow|green)_tripdata_202[34]-12\.parquet')
)
HAVING (FROM december)
