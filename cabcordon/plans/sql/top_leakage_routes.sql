SELECT month,
    row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, pickup_loc NULLS LAST, dropoff_loc)::INT AS position,
    pickup_loc, dropoff_loc, count(*) AS leakage_count
FROM leaks GROUP BY month, pickup_loc, dropoff_loc
QUALIFY position <= 3
