"""DuckDB SQL specifications of each job's expected output, written against views named after the feeds."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INLINE_REFERENCE_PATTERN = re.compile(r"\$\{(\w+)\}")
_IGNORED_SQL_PATTERN = re.compile(
    rf"--[^\n]*|'[^']*'|{_INLINE_REFERENCE_PATTERN.pattern}"
)


def list_specifications() -> list[str]:
    """Return the sorted names of all specifications, covering both jobs and shared steps."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_specification(name: str) -> str:
    """Load a specification as a self-contained SQL statement.

    Specifications referenced by name are prepended as CTEs. A `${name}` reference is inlined as a subquery instead,
    so that it resolves against the tables defined by the enclosing statement.
    """
    *dependencies, (_, statement) = _resolve_dependencies(name).items()
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(name: str) -> dict[str, str]:
    statement = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    tokens = set(re.findall(r"\w+", _IGNORED_SQL_PATTERN.sub("", statement)))
    resolved: dict[str, str] = {}
    for spec_name in list_specifications():
        if spec_name in tokens and spec_name != name:
            resolved |= _resolve_dependencies(spec_name)
    return resolved | {
        name: _INLINE_REFERENCE_PATTERN.sub(
            lambda match: f"({load_specification(match[1])})", statement
        )
    }
