WITH limits AS (
    FROM unnest([55, 65, 75]) a(max_mph), unnest([0.5, 1, 2]::DOUBLE[]) b(min_minutes),
        unnest([10, 20, 30]) c(max_short_fare)
), tested AS (
    SELECT *,
        avg_speed_mph > max_mph OR (duration_minutes < min_minutes AND fare > max_short_fare) OR no_distance AS test
    FROM limits LEFT JOIN (FROM trips WHERE year >= 2023) ON true
)
SELECT max_mph, min_minutes, max_short_fare, count(year) FILTER (test) AS ghost, count(year) FILTER (NOT test) AS clean,
    count(year) FILTER (test IS NULL) AS undecided, coalesce(sum(total_amount) FILTER (NOT test), 0) AS clean_revenue
FROM tested GROUP BY ALL
