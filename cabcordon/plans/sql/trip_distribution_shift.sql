WITH measured AS (
    SELECT taxi_type, source_file,
        unnest(['trip_distance', 'fare_amount', 'tip_amount', 'total_amount', 'congestion_surcharge', 'duration'])
            AS measure,
        unnest([trip_distance, fare, tip_amount, total_amount, congestion_surcharge, secs]) AS x
    FROM trips
), pairs AS (
    SELECT *, lag(source_file) OVER (PARTITION BY taxi_type ORDER BY source_file) AS previous_file
    FROM (SELECT DISTINCT taxi_type, source_file FROM trips) QUALIFY previous_file NOTNULL
), pooled AS (
    SELECT pairs.*, measure, x, true AS is_own FROM pairs JOIN measured USING (taxi_type, source_file)
    UNION ALL
    SELECT pairs.*, measure, x, false
    FROM pairs JOIN measured ON pairs.taxi_type = measured.taxi_type AND previous_file = measured.source_file
), shares AS (
    SELECT *, count(x) FILTER (is_own) OVER whole AS n, count(x) FILTER (NOT is_own) OVER whole AS m,
        count(x) FILTER (is_own) OVER (whole ORDER BY x) / nullif(n, 0)
            - count(x) FILTER (NOT is_own) OVER (whole ORDER BY x) / nullif(m, 0) AS gap
    FROM pooled WINDOW whole AS (PARTITION BY taxi_type, source_file, measure)
)
SELECT taxi_type, source_file, measure, previous_file, n AS readings, m AS previous_readings,
    max(abs(gap)) AS ks_distance, coalesce(ks_distance > 1.95 * sqrt(1 / n + 1 / m), false) AS shifted
FROM shares GROUP BY taxi_type, source_file, measure, previous_file, n, m
