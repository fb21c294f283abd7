"""Independent DuckDB SQL reference implementations of the built-in queries.

Each query has a SQL file of the same name in the ``sql`` directory next to its code. A first line
such as ``-- uses: a, b as c`` includes other SQL files as the CTEs ``a`` and ``c``. Shared files
are in ``plans/sql``. The ``-- reads results of:`` directive includes complete queries instead,
each with its own CTE scope.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_READS_RESULTS_DIRECTIVE = "-- reads results of:"
_PACKAGE_DIR = Path(__file__).parent


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.rglob("sql/*.sql")}


def _collect_statements(reference: str, statements: dict[str, str]) -> None:
    name, _, alias = reference.strip().partition(" as ")
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    header = sql.partition("\n")[0]
    if header.startswith(_USES_DIRECTIVE):
        for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
            _collect_statements(dependency, statements)
    if header.startswith(_READS_RESULTS_DIRECTIVE):
        for query in map(
            str.strip, header.removeprefix(_READS_RESULTS_DIRECTIVE).split(",")
        ):
            statements.setdefault(query, expected_sql(query))
    statements.setdefault(alias or name, sql)


def expected_sql(name: str) -> str:
    """Build a self-contained SQL statement that computes a query's expected rows from the inputs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
