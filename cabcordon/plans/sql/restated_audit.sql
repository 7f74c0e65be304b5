WITH editions AS (
    FROM yellow_reissues QUALIFY issued_at = max(issued_at) OVER (PARTITION BY source_file)
), reissued AS (
    SELECT taxi_type, pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare, tip_amount, total_amount,
        congestion_surcharge
    FROM trips WHERE taxi_type = 'Green' OR source_file NOT IN (SELECT source_file FROM editions)
    UNION ALL
    SELECT 'Yellow', tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance,
        fare_amount, tip_amount, total_amount, congestion_surcharge
    FROM editions
), deduplicated AS (
    SELECT DISTINCT * FROM reissued
), settled AS (
    SELECT a.* FROM deduplicated a ANTI JOIN deduplicated b
        ON a.fare <> 0 AND a.fare = -b.fare AND a.taxi_type = b.taxi_type AND a.pickup_time = b.pickup_time
        AND a.dropoff_time IS NOT DISTINCT FROM b.dropoff_time AND a.trip_distance IS NOT DISTINCT FROM b.trip_distance
        AND a.pickup_loc IS NOT DISTINCT FROM b.pickup_loc AND a.dropoff_loc IS NOT DISTINCT FROM b.dropoff_loc
        AND a.tip_amount IS NOT DISTINCT FROM -b.tip_amount AND a.total_amount IS NOT DISTINCT FROM -b.total_amount
        AND a.congestion_surcharge IS NOT DISTINCT FROM -b.congestion_surcharge
), versions AS (
    SELECT *, (epoch_us(dropoff_time) - epoch_us(pickup_time)) / 1e6 AS secs,
        year(pickup_time) >= 2024 AND dropoff_loc IN (FROM zone_ids)
            AND NOT coalesce(pickup_loc IN (FROM zone_ids), false) AS is_entry
    FROM (
        SELECT 'delivered' AS version, * FROM ${unify_trips}
        UNION ALL SELECT 'reissued', * FROM reissued
        UNION ALL SELECT 'deduplicated', * FROM deduplicated
        UNION ALL SELECT 'settled', * FROM settled
    )
)
SELECT version, date_trunc('month', pickup_time)::TIMESTAMP AS month, count(*) AS trips,
    count(*) FILTER (is_entry) AS entries,
    count(*) FILTER (is_entry AND coalesce(congestion_surcharge, 0) <= 0) AS leaks,
    coalesce(sum(total_amount), 0) AS revenue, coalesce(sum(congestion_surcharge), 0) AS congestion_revenue
FROM versions
WHERE year(pickup_time) >= 2023 AND if(secs > 0, trip_distance / (secs / 3600), 0) <= 65
    AND (secs >= 60 OR fare <= 20) AND (trip_distance <> 0 OR fare <= 0)
GROUP BY ALL
