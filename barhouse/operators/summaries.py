"""Partial aggregates per ticker and month that can be merged into full-history statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTH_KEY = ("ticker", "month_start")


def month_start() -> Column:
    """Truncate ``trade_date`` to the first day of its month."""
    return F.trunc("trade_date", "month").alias("month_start")


def month_summaries(bars: DataFrame) -> DataFrame:
    """Aggregate full months of current bars, each independently of other months.

    A bar counts towards the peak only if the previous close is non-null. For a month's first bar
    that depends on the prior month, so ``inner_peak`` excludes it. The first and last closes are
    kept to resolve month boundaries when merging.
    """
    previous_close = F.lag("close").over(
        Window.partitionBy(*MONTH_KEY).orderBy("trade_date")
    )
    return (
        bars.select("*", month_start())
        .withColumn("counted_close", F.when(previous_close.isNotNull(), F.col("close")))
        .groupBy(*MONTH_KEY)
        .agg(
            F.max("trade_date").alias("last_date"),
            F.count("close").alias("closes"),
            F.min_by("close", "trade_date").alias("first_close"),
            F.max_by("close", "trade_date").alias("last_close"),
            F.max("counted_close").alias("inner_peak"),
        )
    )


def merge_summaries(summaries: DataFrame, lookback_closes: int) -> DataFrame:
    """Roll up monthly summaries into each ticker's ``last_date``, ``peak`` and ``since``.

    ``since`` is the latest month start from which the ticker has at least ``lookback_closes``
    closes, or the start of its first month if it has fewer in total.
    """
    month_window = Window.partitionBy("ticker").orderBy("month_start")
    eligible_first_close = F.when(
        F.lag("last_close").over(month_window).isNotNull(), F.col("first_close")
    )
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    closes_after = F.sum("closes").over(full_window) - F.sum("closes").over(
        month_window
    )
    return (
        summaries.withColumns(
            {
                "peak": F.greatest("inner_peak", eligible_first_close),
                "since": F.when(closes_after < lookback_closes, F.col("month_start")),
            }
        )
        .groupBy("ticker")
        .agg(
            F.max("last_date").alias("last_date"),
            F.max("peak").alias("peak"),
            F.min("since").alias("since"),
        )
    )
