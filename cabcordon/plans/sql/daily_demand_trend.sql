WITH days AS (
    SELECT taxi_type, DATE '2023-01-01' + n::INT AS trip_date
    FROM unnest(['Yellow', 'Green']) fleets(taxi_type), range(1096) offsets(n)
), counts AS (
    SELECT taxi_type, trip_date, count(pickup_time) AS trip_count
    FROM days LEFT JOIN clean USING (taxi_type, trip_date) GROUP BY ALL
)
SELECT today.*,
    avg(other.trip_count) FILTER (today.trip_date - other.trip_date BETWEEN 0 AND 6) AS avg_7_days,
    max(other.trip_count) FILTER (today.trip_date - other.trip_date = 364) AS trips_year_before
FROM counts today JOIN counts other ON today.taxi_type = other.taxi_type
GROUP BY ALL
