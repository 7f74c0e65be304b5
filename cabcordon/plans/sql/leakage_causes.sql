SELECT taxi_type, month,
    CASE
        WHEN fare < 0 THEN 'refund'
        WHEN unitemised_cents > 0 THEN 'billed'
        WHEN congestion_surcharge IS NULL THEN 'unrecorded'
        ELSE 'unpaid'
    END AS cause,
    count(*) AS leaks,
    count(*) - count(DISTINCT (
        pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare, tip_amount, total_amount,
        congestion_surcharge
    )) AS repeats,
    count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, month) AS share
FROM leaks GROUP BY taxi_type, month, cause
