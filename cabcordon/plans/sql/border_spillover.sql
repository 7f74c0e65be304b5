WITH counts AS (
    SELECT if(borough = 'Manhattan', dropoff_loc, NULL) AS border_loc,
        count(*) FILTER (year = 2024) AS trips_2024, count(*) FILTER (year = 2025) AS trips_2025
    FROM clean LEFT JOIN zone_lookup ON dropoff_loc = locationid
    WHERE year IN (2024, 2025) AND dropoff_loc IS NOT NULL AND NOT ends_inside
        AND lower(taxi_type) || strftime(month, '_tripdata_2024-%m.parquet') IN (SELECT filename FROM landed_files)
        AND lower(taxi_type) || strftime(month, '_tripdata_2025-%m.parquet') IN (SELECT filename FROM landed_files)
    GROUP BY ALL
), ratios AS (
    SELECT *, trips_2025 / nullif(trips_2024, 0) AS growth,
        1 / nullif(trips_2024, 0) + 1 / nullif(trips_2025, 0) AS log_variance
    FROM counts
)
SELECT own.border_loc AS dropoff_loc, own.trips_2024, own.trips_2025, own.trips_2024 * rest.growth AS expected_trips,
    100 * (own.growth / nullif(rest.growth, 0) - 1) AS excess_pct,
    (100 + excess_pct) * exp(-1.96 * sqrt(own.log_variance + rest.log_variance)) - 100 AS excess_pct_low,
    (100 + excess_pct) * exp(1.96 * sqrt(own.log_variance + rest.log_variance)) - 100 AS excess_pct_high
FROM ratios own LEFT JOIN ratios rest ON rest.border_loc IS NULL
WHERE own.border_loc IS NOT NULL
