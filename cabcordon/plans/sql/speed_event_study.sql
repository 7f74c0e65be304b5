WITH months AS (
    SELECT month, avg(zone_mph) AS zone_speed, avg(control_mph) AS control_speed, zone_speed - control_speed AS gap,
        var_samp(zone_mph) / count(zone_mph) + var_samp(control_mph) / count(control_mph) AS squared_error
    FROM (
        SELECT month, if(starts_inside, avg_speed_mph, NULL) AS zone_mph,
            if(starts_inside, NULL, avg_speed_mph) AS control_mph
        FROM clean WHERE secs > 0 AND (starts_inside OR NOT ends_inside)
    )
    GROUP BY month
)
SELECT later.* EXCLUDE squared_error, later.gap - earlier.gap AS effect,
    sqrt(later.squared_error + earlier.squared_error) AS std_error
FROM months later LEFT JOIN months earlier ON later.month = earlier.month + INTERVAL 1 YEAR
