WITH routes AS (
    SELECT pickup_loc, dropoff_loc, starts_inside, ends_inside, paid, count(*) AS n
    FROM clean WHERE year >= 2024 GROUP BY ALL
), moved AS (
    SELECT locationid, coalesce(sum(n), 0)::BIGINT AS entering, coalesce(sum(n) FILTER (NOT paid), 0)::BIGINT AS leaking
    FROM zone_lookup LEFT JOIN routes
        ON ends_inside <> (dropoff_loc IS NOT DISTINCT FROM locationid)
        AND starts_inside = (pickup_loc IS NOT DISTINCT FROM locationid)
    GROUP BY locationid
)
SELECT locationid, locationid IN (FROM zone_ids) AS in_zone, entering AS entries, leaking AS leaks,
    entering - (SELECT count(*) FROM entries) AS entries_change, leaking - (SELECT count(*) FROM leaks) AS leaks_change,
    (entering - leaking) / nullif(entering, 0) AS compliance_rate
FROM moved
