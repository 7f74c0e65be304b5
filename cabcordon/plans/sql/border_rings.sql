WITH RECURSIVE neighbours AS (
    SELECT here, there
    FROM (
        SELECT unnest([pickup_loc, dropoff_loc]) AS here, unnest([dropoff_loc, pickup_loc]) AS there, trip_distance
        FROM clean
    )
    WHERE here <> there
        AND here IN (SELECT locationid FROM zone_lookup) AND there IN (SELECT locationid FROM zone_lookup)
    GROUP BY ALL HAVING avg((trip_distance <= 2)::INT) > 0.5
), walks(here, steps) AS (
    SELECT locationid, 0 FROM zone_ids
    UNION
    SELECT there, steps + 1 FROM walks JOIN neighbours USING (here) WHERE steps < (SELECT count(*) FROM zone_lookup)
)
SELECT locationid, (SELECT min(steps) FROM walks WHERE here = locationid) AS ring,
    (SELECT count(*) FROM neighbours WHERE here = locationid) AS neighbours
FROM zone_lookup
