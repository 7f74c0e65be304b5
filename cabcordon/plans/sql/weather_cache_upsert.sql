WITH newest AS (
    SELECT DISTINCT ON (site, trip_date) site, trip_date, precipitation AS reading
    FROM readings ORDER BY precipitation IS NULL, fetched_at DESC, response_id DESC, position DESC
), cached AS (
    SELECT 'central' AS site, trip_date, precipitation AS stored, true AS is_cached FROM daily_weather
)
SELECT site, trip_date, coalesce(reading, stored) AS precipitation,
    CASE
        WHEN is_cached IS NULL THEN 'inserted'
        WHEN coalesce(reading, stored) IS DISTINCT FROM stored THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM newest FULL JOIN cached USING (site, trip_date)
