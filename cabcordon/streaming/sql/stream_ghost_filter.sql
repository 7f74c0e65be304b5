SELECT *, 'ghost' AS verdict FROM ${ghost_audit_log}
UNION ALL
SELECT *, 'clean' FROM ${ghost_trip_filter}
