SELECT (3 - grouping(taxi_type) - grouping(vendor_id) - grouping(month))::INT AS level, taxi_type, vendor_id, month,
    count(*) AS entries, count(*) FILTER (paid) AS compliant, avg(paid::INT) AS compliance_rate
FROM entries GROUP BY ROLLUP (taxi_type, vendor_id, month) HAVING count(*) > 0
