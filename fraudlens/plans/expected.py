"""DuckDB reference queries that independently compute expected results from the exported tables.

Each file in ``sql`` is one query, named for what it computes. Its header may list the queries it
depends on (``-- uses:``) and the plan's columns that SQL cannot reproduce (``-- omits:``), such
as processing timestamps and free-text messages.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


class SqlStatements:
    """SQL queries loaded from one or more directories, keyed by file stem."""

    def __init__(self, *sql_dirs: Path) -> None:
        sql_files = [file for sql_dir in sql_dirs for file in sql_dir.glob("*.sql")]
        self._texts = {
            file.stem: file.read_text(encoding="utf-8") for file in sql_files
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def omitted(self, name: str) -> list[str]:
        """Return the plan's columns that the reference query omits."""
        return self._header(name, "omits")

    def is_complete(self, name: str) -> bool:
        """Return whether a reference query exists and covers every column of the plan."""
        return name in self and not self.omitted(name)

    def query(self, name: str) -> str:
        """Build a runnable query with its dependencies as common table expressions."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in self._needed(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _needed(self, name: str) -> list[str]:
        dependencies = [
            dep
            for direct_dep in self._header(name, "uses")
            for dep in self._needed(direct_dep)
        ]
        return list(dict.fromkeys([*dependencies, name]))

    def _header(self, name: str, label: str) -> list[str]:
        match = re.search(rf"^-- {label}: (.+)$", self._texts[name], re.MULTILINE)
        return match.group(1).split(", ") if match else []
