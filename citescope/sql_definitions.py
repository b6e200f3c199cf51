"""Reference SQL (DuckDB dialect) that defines the expected result of each exact query.

The statements are written for clarity, not for scale, and share no code with the Spark queries; the tests
compare the two. Each is stored in a `sql/` folder next to its query and references the input tables by name.
A `-- uses: a, b` line declares the statements it depends on, and `$ws` expands to all whitespace characters.
"""

import re
from collections.abc import Iterable
from pathlib import Path

from citescope.functions.text import WHITE_SPACE

_WHITE_SPACE_SQL = (
    "concat(" + ", ".join(f"chr({ord(character)})" for character in WHITE_SPACE) + ")"
)


def find_sql_files(extra_roots: Iterable[Path] = ()) -> dict[str, Path]:
    """Map statement names to SQL files in this package and in any extra roots with the same layout."""
    return {
        path.stem: path
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }


def build_sql_definition(name: str, extra_roots: Iterable[Path] = ()) -> str:
    """Build a self-contained SQL statement that includes its dependencies as common table expressions."""
    files = find_sql_files(extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = sql.replace("$ws", _WHITE_SPACE_SQL)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
