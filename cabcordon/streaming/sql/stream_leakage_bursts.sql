WITH instants AS (
    SELECT pickup_loc, pickup_time, count(*) AS n,
        pickup_time > lag(pickup_time) OVER (PARTITION BY pickup_loc ORDER BY pickup_time)
            + INTERVAL 30 MINUTES AS opens
    FROM leaks GROUP BY pickup_loc, pickup_time
)
SELECT pickup_loc, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup, sum(n)::BIGINT AS leaks
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pickup_loc ORDER BY pickup_time) AS burst FROM instants)
GROUP BY pickup_loc, burst HAVING sum(n) >= 2
