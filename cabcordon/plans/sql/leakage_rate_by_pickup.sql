SELECT pickup_loc, borough, zone_name, count(*) AS entries, count(*) FILTER (NOT paid) AS leaks,
    leaks / count(*) AS leakage_rate, rank() OVER (ORDER BY leakage_rate DESC) AS rate_rank
FROM entries LEFT JOIN zone_lookup ON pickup_loc = locationid
GROUP BY pickup_loc, borough, zone_name
