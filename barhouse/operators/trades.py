"""Validation and deduplication of the venue's raw ticks into trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRADE_ORDER = ("traded_at", "trade_id")


def valid_trades(ticks: DataFrame) -> DataFrame:
    """Return distinct trades with a non-null ticker, a positive price and a positive size."""
    is_valid = F.isnotnull("ticker") & (F.col("price") > 0) & (F.col("shares") > 0)
    return ticks.filter(is_valid).distinct()
