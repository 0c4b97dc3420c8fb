"""Reference implementations of the corpus queries in DuckDB SQL, used to test the Spark results.

Each file is named after its query and reads the input tables as views.
"""

from pathlib import Path


def load_sql(query_name: str) -> str:
    """Return the SQL text of the named query."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text()
