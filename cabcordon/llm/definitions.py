"""Reference DuckDB SQL for independently validating query results. The queries themselves do not run it."""

from importlib.resources import files

EXACT_DUPLICATES_SQL = (files(__package__) / "sql" / "exact_duplicates.sql").read_text(
    encoding="utf-8"
)
