SELECT date_trunc('hour', pickup_time) AS hour_start, count(*) AS entries, count(*) FILTER (NOT paid) AS leaks,
    avg(paid::INT) AS compliance_rate
FROM entries GROUP BY ALL
