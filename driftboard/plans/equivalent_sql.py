"""Reference implementations of the plans in DuckDB SQL, used to cross-check results in tests.

Each file in ``sql/`` is one statement over the dataset's tables. A first line of the form
``-- uses: a, b`` declares dependencies on other files, which the statement can query as tables.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    """Check whether a SQL file exists for the given name."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(sql: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions (CTEs)."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    header = sql.partition("\n")[0]
    names = (
        header.removeprefix(_USES_DIRECTIVE).split(",")
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    for name in map(str.strip, names):
        if name not in dependencies:
            _collect_dependencies(_read_sql(name), dependencies)
            dependencies[name] = _read_sql(name)
