WITH editions AS (
    FROM yellow_reissues QUALIFY issued_at = max(issued_at) OVER (PARTITION BY source_file)
), both_editions AS (
    SELECT issued_at IS NOT NULL AS is_new, source_file, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
        dolocationid, trip_distance, fare_amount, tip_amount, total_amount, congestion_surcharge
    FROM (FROM editions UNION ALL BY NAME FROM yellow_trips)
), common AS (
    SELECT * EXCLUDE is_new FROM both_editions WHERE is_new
    INTERSECT ALL
    SELECT * EXCLUDE is_new FROM both_editions WHERE NOT is_new
), files AS (
    SELECT DISTINCT source_file, issued_at,
        (SELECT count(*) FROM common WHERE source_file = editions.source_file) AS kept
    FROM editions
)
SELECT 'Yellow' AS taxi_type, source_file, issued_at, kept, count(*) FILTER (NOT is_new) - kept AS removed,
    count(*) FILTER (is_new) - kept AS added, coalesce(sum(if(is_new, 1, -1) * total_amount), 0) AS revenue_change
FROM files JOIN both_editions USING (source_file)
GROUP BY source_file, issued_at, kept
