WITH usual AS (
    SELECT taxi_type, month, congestion_surcharge AS usual_surcharge
    FROM entries WHERE paid GROUP BY taxi_type, month, congestion_surcharge
    QUALIFY row_number() OVER (PARTITION BY taxi_type, month ORDER BY count(*) DESC, congestion_surcharge) = 1
)
SELECT taxi_type, month, count(*) FILTER (NOT paid) AS leaks, usual_surcharge, leaks * usual_surcharge AS lost_surcharge
FROM entries LEFT JOIN usual USING (taxi_type, month)
GROUP BY taxi_type, month, usual_surcharge
