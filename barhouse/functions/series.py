"""Window frames and arithmetic over one ticker's bars in date order.

"N days" always means N stored rows: missing sessions are not filled. These frames are meant
for data with one row per ticker and date, where the calendar bounds the size of a partition
however large or skewed the raw table is.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def ticker_window() -> WindowSpec:
    """A ticker's rows, oldest first."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def trailing_window(count: int) -> WindowSpec:
    """The current row and the ``count - 1`` before it."""
    return ticker_window().rowsBetween(1 - count, Window.currentRow)


def preceding_window(count: int) -> WindowSpec:
    """The ``count`` rows before the current one."""
    return ticker_window().rowsBetween(-count, -1)


def following_window(count: int) -> WindowSpec:
    """The ``count`` rows after the current one."""
    return ticker_window().rowsBetween(1, count)


def expanding_window() -> WindowSpec:
    """Every row up to and including the current one."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window() -> WindowSpec:
    """A ticker's whole history. It is ordered so that it shares a pass with the other frames."""
    return ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def row_number() -> Column:
    """The row's position in its ticker's history, from 1."""
    return F.row_number().over(ticker_window())


def lag(value: Column | str, rows: int = 1) -> Column:
    """``value`` as it was ``rows`` rows ago."""
    return F.lag(value, rows).over(ticker_window())


def lead(value: Column | str, rows: int = 1) -> Column:
    """``value`` as it will be ``rows`` rows on."""
    return F.lead(value, rows).over(ticker_window())


def over_full_frame(aggregate: Column, count: int) -> Column:
    """``aggregate`` over the last ``count`` rows, null until that many exist."""
    return F.when(row_number() >= count, aggregate.over(trailing_window(count)))


def relative_change(new: Column, old: Column) -> Column:
    """``(new - old) / old``, null when ``old`` is zero."""
    return F.try_divide(new - old, old)


def growth(new: Column, old: Column) -> Column:
    """``new / old - 1``, null when ``old`` is zero."""
    return F.try_divide(new, old) - 1


def forward_return(rows: int) -> Column:
    """What buying at this close and selling ``rows`` bars later would have earned."""
    return growth(lead("close", rows), F.col("close"))


def compound_returns(returns: Column | str) -> Column:
    """Aggregate returns into one, skipping nulls and total losses (-1 or less)."""
    return F.expm1(F.sum(F.log1p(returns)))


def robust_scale(value: Column | str, frame: WindowSpec) -> Column:
    """A mean absolute value taken on square roots, so that a rare outlier barely moves it."""
    return F.avg(F.sqrt(F.abs(value))).over(frame) ** 2


def flag(condition: Column) -> Column:
    """1 where ``condition`` holds, 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
