"""Reference SQL for the queries, in DuckDB's dialect.

The statements document the Spark code, and the tests compare their results with it. A statement's
first line may declare its dependencies, as in ``-- uses: staged_sales, selected_regions``.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


class SqlStatementRegistry:
    """The ``.sql`` files in this package and any additional directories, indexed by name."""

    def __init__(self, *extra_dirs: Path):
        roots = (Path(__file__).parent, *extra_dirs)
        files = [file for root in roots for file in root.rglob("*.sql")]
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def get(self, name: str, **overrides: str) -> str:
        """Return a statement that needs only the input tables, with its dependencies as CTEs.

        Keyword arguments replace one statement with another, as in ``loaded_sales="clean_sales"``.
        """
        override_sql = {
            old: f"{_USES_DIRECTIVE} {new}\nSELECT * FROM {new}\n"
            for old, new in overrides.items()
        }
        sql_by_name = self._texts | override_sql
        cte_names = dict.fromkeys(_resolve_dependencies(name, sql_by_name))
        cte_definitions = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in cte_names
        )
        return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> list[str]:
    first_line = sql_by_name[name].partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return [
        cte_name
        for dep in dependencies
        for cte_name in _resolve_dependencies(dep.strip(), sql_by_name)
    ] + [name]
