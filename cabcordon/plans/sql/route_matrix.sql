SELECT year, pickup_loc, dropoff_loc, count(*) AS trips, sum(total_amount) AS revenue,
    quantile_cont(duration_minutes, 0.5) FILTER (secs > 0) AS median_minutes,
    quantile_cont(duration_minutes, 0.9) FILTER (secs > 0) AS p90_minutes
FROM clean GROUP BY ALL
