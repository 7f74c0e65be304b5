-- The views that the definitions share, with the default parameters.
WITH RECURSIVE raw_trips AS (
    SELECT 'Yellow' AS taxi_type, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time, *
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'Green' AS taxi_type, lpep_pickup_datetime AS pickup_time, lpep_dropoff_datetime AS dropoff_time, *
    FROM green_trips
), trips AS (
    SELECT *, pulocationid AS pickup_loc, dolocationid AS dropoff_loc, fare_amount AS fare,
        (epoch_us(dropoff_time) - epoch_us(pickup_time)) / 1e6 AS secs,
        secs / 60 AS duration_minutes,
        if(secs > 0, trip_distance / (secs / 3600), 0) AS avg_speed_mph,
        avg_speed_mph > 65 AS too_fast,
        duration_minutes < 1 AND fare > 20 AS short_expensive,
        trip_distance = 0 AND fare > 0 AS no_distance,
        too_fast OR short_expensive OR no_distance AS is_ghost,
        round(100 * (
            total_amount - fare - extra - tip_amount - tolls_amount
            - coalesce(congestion_surcharge, 0) - coalesce(airport_fee, 0)
        )) AS unitemised_cents,
        year(pickup_time) AS year, date_trunc('month', pickup_time)::TIMESTAMP AS month,
        pickup_time::DATE AS trip_date, dayofweek(pickup_time) AS weekday, hour(pickup_time) AS hour,
        nullif(regexp_extract(source_file, '\d{4}-(0[1-9]|1[0-2])'), '') AS period
    FROM raw_trips
), zone_ids AS (
    SELECT locationid FROM zone_lookup
    WHERE borough = 'Manhattan' AND zone_name <> ''
        AND NOT regexp_matches(zone_name, 'Harlem|Inwood|Washington Heights')
), clean AS (
    SELECT *,
        coalesce(pickup_loc IN (FROM zone_ids), false) AS starts_inside,
        coalesce(dropoff_loc IN (FROM zone_ids), false) AS ends_inside,
        coalesce(congestion_surcharge > 0, false) AS paid,
        if(fare > 0, tip_amount / fare, NULL) AS tip_ratio
    FROM trips WHERE year >= 2023 AND NOT is_ghost
), entries AS (
    FROM clean WHERE year >= 2024 AND ends_inside AND NOT starts_inside
), leaks AS (
    FROM entries WHERE NOT paid
), zone_speeds AS (
    FROM clean WHERE starts_inside AND secs > 0
), anchors AS (
    SELECT page_id, fetched_at, unnest(regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>', '', 'g'),
        '(?is)<a\s(?:(?:"[^"]*"|''[^'']*''|[^>"''])*?\s)??href\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1
    )) AS written
    FROM listing_pages
), links AS (
    SELECT page_id, fetched_at, href, split_part(href, '/', -1) AS filename
    FROM (
        SELECT *, if(written[1] IN ('"', ''''), written[2:-2], written) AS unquoted, array_to_string([
            CASE WHEN piece = '&amp;' THEN '&' WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INT) ELSE piece END
            FOR piece IN regexp_extract_all(unquoted, '&amp;|&#\d+;|[^&]+|&')
        ], '') AS href
        FROM anchors
    )
    WHERE contains(href, '2025') AND contains(href, 'parquet') AND regexp_matches(href, 'yellow|green')
), answers AS (
    SELECT response_id, site, fetched_at, if(json_valid(body), body, NULL)::JSON AS doc,
        json_extract_string(doc, '$.daily.time[*]') AS dates,
        json_extract(doc, '$.daily.precipitation_sum[*]') AS amounts
    FROM weather_responses
), valid_answers AS (
    FROM answers
    WHERE json_type(doc, '$.daily.time') = 'ARRAY' AND json_type(doc, '$.daily.precipitation_sum') = 'ARRAY'
        AND len(dates) = len(amounts)
        AND len(dates) = len([d FOR d IN dates IF d SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(d AS DATE) NOTNULL])
        AND len([a FOR a IN amounts IF json_type(a) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')]) = 0
), readings AS (
    SELECT * REPLACE (try_cast(trip_date AS DATE) AS trip_date, try_cast(precipitation AS DOUBLE) AS precipitation)
    FROM (
        SELECT response_id, site, fetched_at, (generate_subscripts(dates, 1) - 1)::INT AS position,
            unnest(dates) AS trip_date, unnest(amounts) AS precipitation
        FROM valid_answers
    )
), december AS (
    SELECT count(*) = 0 AS is_missing FROM landed_files WHERE contains(filename, '2025-12')
)
