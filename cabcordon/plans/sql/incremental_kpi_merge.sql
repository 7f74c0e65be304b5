SELECT month, pickup_loc, count(*) AS trip_count, sum(total_amount) AS revenue,
    sum(congestion_surcharge) AS congestion_revenue, avg(trip_distance) AS avg_distance
FROM clean GROUP BY ALL
