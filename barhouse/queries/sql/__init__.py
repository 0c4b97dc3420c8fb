"""DuckDB SQL reference implementations of the queries, used by tests to verify Spark results.

Each file is named after its query, uses that query's default parameters and reads the input
tables as views. A ``$name`` placeholder expands to the text of another file, here or in ``parts``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load the SQL of a query or fragment, expanding placeholders recursively."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    template = Template(path.read_text().strip())
    return template.substitute(
        {part: load_sql(part) for part in template.get_identifiers()}
    )


def load_all_sql() -> dict[str, str]:
    """Load the SQL of every query that has an exact SQL equivalent, keyed by query name."""
    return {path.stem: load_sql(path.stem) for path in sorted(_SQL_DIR.glob("*.sql"))}
