WITH days AS (
    SELECT vendor_id, trip_date, count(*) AS n, count(*) FILTER (NOT paid) AS k,
        row_number() OVER (PARTITION BY vendor_id ORDER BY trip_date) AS nth,
        sum(k) OVER (PARTITION BY vendor_id) / sum(n) OVER (PARTITION BY vendor_id) AS overall_rate
    FROM entries GROUP BY vendor_id, trip_date
), runs AS (
    SELECT vendor_id, min(trip_date) AS first_day, max(trip_date) AS last_day, sum(n)::BIGINT AS entries,
        sum(k)::BIGINT AS leaks, overall_rate
    FROM (SELECT *, nth - row_number() OVER (PARTITION BY vendor_id ORDER BY nth) AS run FROM days WHERE k / n >= 0.9)
    GROUP BY vendor_id, run, overall_rate
)
SELECT *,
    leaks * ln(leaks / entries / overall_rate)
        + (entries - leaks) * ln(if(leaks = entries, 1, (1 - leaks / entries) / (1 - overall_rate))) AS evidence
FROM runs WHERE evidence >= 10
