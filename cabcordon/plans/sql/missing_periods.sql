SELECT period, count(filename) AS matching_files, count(filename) = 0 AS missing,
    count(*) FILTER (filename = 'yellow_tripdata_' || period || '.parquet') > 0 AS has_yellow,
    count(*) FILTER (filename = 'green_tripdata_' || period || '.parquet') > 0 AS has_green
FROM (SELECT strftime(DATE '2023-01-01' + to_months(n::INT), '%Y-%m') AS period FROM range(36) months(n))
LEFT JOIN landed_files ON contains(filename, period)
GROUP BY period
