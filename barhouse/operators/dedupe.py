"""Deduplicate rows by key.

Potentially hot keys are deduplicated with an aggregation. Map-side partial aggregation keeps one
row per key, so even a key with billions of rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.skew import split_hot_keys
from barhouse.schemas import BAR_KEY

# About 80 years of trading sessions. A ticker with more rows than this is mostly duplicates.
_MAX_ROWS_PER_TICKER = 20_000


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    grouped = df.groupBy(*key)
    if len(order) == 1:
        # Separate fixed-width buffers let Spark use hash aggregation and prune unused columns.
        deduped = grouped.agg(
            *(agg_func(name, order[0]).alias(name) for name in value_cols)
        )
    else:
        row = agg_func(F.struct(*value_cols), F.struct(*order))
        deduped = grouped.agg(row.alias("_row")).select(*key, "_row.*")
    return deduped.select(*df.columns)


def keep_last(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order`` per key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, key, order, F.max_by)


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``order`` per key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, key, order, F.min_by)


def current_bars(prices: DataFrame, buckets: int = 0) -> DataFrame:
    """Return the most recently loaded bar for each ticker and date, even if it contains nulls.

    If ``buckets`` is set, the same shuffle also splits the bars by ticker into that many partitions.
    """
    if buckets:
        prices = _deduplicate_hot_tickers(prices, _MAX_ROWS_PER_TICKER).repartition(
            buckets, "ticker"
        )
    return keep_last(prices, BAR_KEY, ["run_ts"])


def _deduplicate_hot_tickers(prices: DataFrame, rows_per_ticker: int) -> DataFrame:
    regular_df, hot_df = split_hot_keys(prices, ["ticker"], rows_per_ticker)
    return (
        regular_df if hot_df is None else regular_df.unionByName(current_bars(hot_df))
    )


def current_bars_by_ticker(
    prices: DataFrame,
    rows_per_ticker: int = _MAX_ROWS_PER_TICKER,
    partitions: int | None = None,
) -> DataFrame:
    """Return the same rows as :func:`current_bars`, partitioned by ticker and sorted by date.

    Downstream windows over a ticker's history reuse this shuffle and sort. Tickers with more than
    about ``rows_per_ticker`` rows are pre-aggregated to avoid skewed tasks. Spark chooses the
    partition count unless ``partitions`` is set.
    """
    preaggregated = _deduplicate_hot_tickers(prices, rows_per_ticker)
    if partitions is not None:
        preaggregated = preaggregated.repartition(partitions, "ticker")
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date", "run_ts")
    is_superseded = (
        F.lead("trade_date").over(ticker_window).eqNullSafe(F.col("trade_date"))
    )
    return (
        preaggregated.withColumn("_current", ~is_superseded)
        .filter("_current")
        .drop("_current")
    )


def loaded_before(prices: DataFrame, cutoff_ts: datetime) -> DataFrame:
    """Return the price rows loaded before ``cutoff_ts``."""
    return prices.filter(F.col("run_ts") < F.lit(cutoff_ts))
