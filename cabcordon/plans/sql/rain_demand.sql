WITH rainy_days AS (
    SELECT trip_date FROM readings
    WHERE precipitation > 0 AND response_id = (
        SELECT last(response_id ORDER BY fetched_at, response_id) FROM valid_answers WHERE site = 'central'
    )
)
SELECT trip_date, (trip_date IN (FROM rainy_days))::INT AS rainy, count(*) AS trip_count FROM clean GROUP BY trip_date
