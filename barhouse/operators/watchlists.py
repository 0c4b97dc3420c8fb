"""Watchlist symbol operations. Matching is case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _non_null_entries(watchlist: DataFrame) -> DataFrame:
    return watchlist.filter(F.isnotnull("tickers")).withColumnRenamed(
        "tickers", "ticker"
    )


def distinct_symbols(watchlist: DataFrame) -> DataFrame:
    """Return the distinct ``ticker`` values across all watchlists."""
    return _non_null_entries(watchlist).select("ticker").distinct()


def distinct_memberships(watchlist: DataFrame) -> DataFrame:
    """Return the distinct ``list_id, ticker`` pairs."""
    return _non_null_entries(watchlist).select("list_id", "ticker").distinct()


def only_watched(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Filter to tickers on any watchlist. Reduce hot tickers to a few rows first to avoid skew."""
    return rows.join(distinct_symbols(watchlist), "ticker", "left_semi")


def symbol_counts(watchlist: DataFrame) -> DataFrame:
    """Count the distinct watchlists and total entries for each non-blank symbol."""
    return (
        _non_null_entries(watchlist)
        .filter(F.trim("ticker") != "")
        .groupBy("ticker")
        .agg(F.count_distinct("list_id").alias("lists"), F.count("*").alias("entries"))
    )
