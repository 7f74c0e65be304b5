FROM (
    SELECT 65 AS max_mph, * FROM ${full_audit_run}
    UNION ALL
    SELECT 55, * FROM ${full_audit_run at 55 mph}
)
WHERE dataset NOT IN ('imputed_december_2025', 'unified_trips', 'congestion_zone')
