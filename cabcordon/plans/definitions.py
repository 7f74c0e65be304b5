"""Reference SQL definitions used to verify job results independently. No job runs this SQL.

The queries use the DuckDB dialect and expect each input table to be registered as a view of the same name.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")
_SPEED_LIMIT_INCLUDE_PATTERN = re.compile(r"\$\{(\w+) at (\d+) mph\}")


def load_sql_definition(name: str, package: str = "cabcordon.plans") -> str:
    """Load the package's ``sql/<name>.sql`` and render it as an executable query."""
    return render_query(_read_sql(package, name))


def render_query(query: str) -> str:
    """Prepend the shared views to a query and expand its ``${name}`` includes.

    ``${name at 55 mph}`` includes a definition with its own copy of the views, overriding the ghost trip speed limit.
    """
    return f"{_read_sql('cabcordon.plans', 'views')}SELECT * FROM (\n{_expand_includes(query)})"


def _expand_includes(query: str) -> str:
    def render_with_speed_limit(match: re.Match) -> str:
        return f"({load_sql_definition(match[1])})".replace(
            "avg_speed_mph > 65", f"avg_speed_mph > {match[2]}"
        )

    query = _SPEED_LIMIT_INCLUDE_PATTERN.sub(render_with_speed_limit, query)
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{_expand_includes(_read_sql('cabcordon.plans', match[1]))})",
        query,
    )


def _read_sql(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
