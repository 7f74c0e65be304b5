WITH stock AS (
    SELECT source_file AS filename, count(*) AS row_count FROM trips GROUP BY ALL
), listed AS (
    SELECT DISTINCT filename FROM links WHERE filename <> ''
), donors AS (
    SELECT unnest([
        'yellow_tripdata_2023-12.parquet', 'green_tripdata_2023-12.parquet',
        'yellow_tripdata_2024-12.parquet', 'green_tripdata_2024-12.parquet'
    ]) AS filename
    WHERE NOT EXISTS (FROM listed JOIN stock USING (filename) WHERE contains(listed.filename, '2025-12'))
), wanted AS (
    SELECT filename, 'listed' AS reason FROM listed
    UNION ALL
    SELECT filename, 'donor' FROM donors ANTI JOIN listed USING (filename)
)
SELECT filename, reason, stock.row_count IS NOT NULL AS landed, coalesce(stock.row_count, 0) AS row_count
FROM wanted LEFT JOIN stock USING (filename)
