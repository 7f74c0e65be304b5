WITH figures AS (
    SELECT period, unnest(['trips', 'avg_distance', 'avg_fare', 'avg_total', 'avg_surcharge']) AS measure,
        unnest([trips, avg_distance, avg_fare, avg_total, avg_surcharge]) AS figure
    FROM ${period_stats}
)
SELECT landed.period, landed.measure, 0.3 * older.figure + 0.7 * newer.figure AS estimated, landed.figure AS actual,
    100 * (estimated - actual) / nullif(actual, 0) AS percent_error
FROM figures landed
JOIN figures older ON older.measure = landed.measure AND older.period = '2023' || landed.period[5:]
JOIN figures newer ON newer.measure = landed.measure AND newer.period = '2024' || landed.period[5:]
WHERE landed.period LIKE '2025%'
