WITH touching AS (
    FROM clean WHERE secs > 0 AND (starts_inside OR ends_inside)
), loads AS (
    SELECT instant, change, sum(change) OVER (ORDER BY instant)::BIGINT AS under_way
    FROM (SELECT unnest([pickup_time, dropoff_time]) AS instant, unnest([1, -1]) AS change FROM touching)
)
SELECT instant::DATE AS trip_date, count(*) AS pickups, max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_time
FROM loads WHERE change = 1 GROUP BY ALL
