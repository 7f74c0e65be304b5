SELECT pickup_loc, count(*) AS trip_count, sum(total_amount) AS revenue FROM clean GROUP BY ALL
