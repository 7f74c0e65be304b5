WITH amounts AS (
    SELECT month(month) = 12 AS in_december, unnest(['trips', 'revenue', 'congestion_revenue']) AS measure,
        unnest([1, total_amount, congestion_surcharge]) AS amount
    FROM clean WHERE year = 2025
), estimates AS (
    SELECT unnest(['trips', 'revenue', 'congestion_revenue']) AS measure,
        unnest([trips, trips * avg_total, trips * avg_surcharge]) AS estimate
    FROM ${impute_missing_december}
), parts AS (
    SELECT measure, coalesce(sum(amount) FILTER (NOT in_december), 0) AS observed,
        if((FROM december), any_value(estimate), coalesce(sum(amount) FILTER (in_december), 0)) AS december
    FROM unnest(['trips', 'revenue', 'congestion_revenue']) names(measure)
    LEFT JOIN amounts USING (measure)
    LEFT JOIN estimates USING (measure)
    GROUP BY measure
)
SELECT *, observed + december AS full_year, (FROM december) AS imputed FROM parts
