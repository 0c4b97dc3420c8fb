"""SQL literal formatting, for long IN lists and statements that cannot be parameterised."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape dollar signs to prevent Spark SQL variable substitution.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def sql_literal(value: str | date) -> str:
    """Format a string or date as an escaped SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"'{value.translate(_ESCAPES)}'"


def isin_literals(col_name: str, values: Collection[str | date]) -> Column:
    """Build an IN predicate that is pushed down like ``isin`` but avoids a JVM call per value."""
    in_list = ", ".join(map(sql_literal, values))
    return F.expr(f"`{col_name}` IN ({in_list})") if values else F.lit(False)
