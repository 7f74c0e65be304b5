SELECT DISTINCT * FROM ${unify_trips}
