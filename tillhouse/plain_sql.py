"""Reference queries in plain DuckDB SQL, used to validate the results of the Spark jobs.

Each statement is a file in the `sql` directory of the package that computes the result. It expects the
stored tables and feeds to be registered as views with the same names. Leading `-- uses: a, b` lines
declare dependencies on other statements, which are included as CTEs.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named result has a reference query. Estimates, models and sequential rules cannot have one."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named statement and its dependencies as one self-contained query."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    while sql.startswith(_USES_DIRECTIVE):
        header, _, sql = sql.partition("\n")
        for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
            _collect_dependencies(dependency.strip(), ctes)
    ctes[name] = sql
