WITH cells AS (
    SELECT hour, starts_inside, year, if(year = 2025, 1, -1) * avg(avg_speed_mph) AS signed_mean,
        var_samp(avg_speed_mph) / count(*) AS squared_error
    FROM clean WHERE secs > 0 AND year IN (2024, 2025) AND (starts_inside OR NOT ends_inside)
    GROUP BY hour, starts_inside, year
)
SELECT hour,
    if(count(*) FILTER (starts_inside) = 2, sum(signed_mean) FILTER (starts_inside), NULL) AS zone_change,
    if(count(*) FILTER (NOT starts_inside) = 2, sum(signed_mean) FILTER (NOT starts_inside), NULL) AS control_change,
    zone_change - control_change AS effect,
    if(count(squared_error) = 4, sqrt(sum(squared_error)), NULL) AS std_error
FROM cells GROUP BY hour
