"""Reference DuckDB SQL for independently verifying the results of the named queries.

Each ``sql/<name>.sql`` spec is stored next to its query's code and assumes the default settings.
A ``-- uses: a, b`` line declares the other specs it reads as tables. A ``{{name}}`` placeholder
inlines a spec with its dependencies, so it can run against modified input tables.
``{{name, a day earlier}}`` does the same with the history range ending one day earlier.
"""

import re
from pathlib import Path

from pacemill.settings import DEFAULT_SETTINGS

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def find_spec_files(*extra_roots: Path) -> dict[str, Path]:
    """Map spec names to SQL files in this package and in ``extra_roots`` with the same layout."""
    roots = (_PACKAGE_DIR, *extra_roots)
    return {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}


def build_spec_sql(name: str, spec_files: dict[str, Path] | None = None) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    spec_files = spec_files or find_spec_files()
    ctes: dict[str, str] = {}

    def expand_placeholder(match: re.Match) -> str:
        end_date = DEFAULT_SETTINGS.days_ago(2 if match[2] else 1)
        return build_spec_sql(match[1], spec_files).replace(
            f"'{DEFAULT_SETTINGS.yesterday}'", f"'{end_date}'"
        )

    def add_cte(spec_name: str) -> None:
        if spec_name not in ctes:
            sql = spec_files[spec_name].read_text("utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[spec_name] = re.sub(
                r"\{\{(\w+)(, a day earlier)?\}\}", expand_placeholder, sql
            )

    add_cte(name)
    cte_sql = ",\n".join(f"{spec_name} AS (\n{sql})" for spec_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
