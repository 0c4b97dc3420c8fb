"""Recursive indicators, where each row depends on the previous row's result.

Window functions cannot express these recurrences, so each ticker's bars are streamed in date
order through a small pandas function, with many tickers per batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions import kernels, series
from barhouse.operators.models import in_mart, with_features
from barhouse.schemas import BAR_KEY

_BAR_COLUMNS = "ticker string, trade_date date, close double"


def _partition_and_sort_by_ticker(df: DataFrame) -> DataFrame:
    return df.repartition("ticker").sortWithinPartitions(*BAR_KEY)


def exponential_averages(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute fast and slow EMAs over all non-null closes to date, with MACD and signal line."""
    closes = bars.where(F.isnotnull("close")).select(*BAR_KEY, "close")
    return _partition_and_sort_by_ticker(closes).mapInPandas(
        partial(kernels.exponential_averages, fast=fast, slow=slow, signal=signal),
        f"{_BAR_COLUMNS}, ema_{fast} double, ema_{slow} double, macd double, macd_signal double",
    )


def trailing_stop_trades(bars: DataFrame, stop_share: float = 0.9) -> DataFrame:
    """Simulate trades that enter on a breakout and exit on a trailing stop.

    The stop triggers when the close falls to ``stop_share`` of the highest close since entry.
    Each ticker has at most one position at a time. Open trades have a null exit and return.
    """
    # Feature computation drops the bar after a null close, but that bar can still trigger a stop.
    # The null-close row is retained, so backfill it from that bar. This way prices and signals
    # come from a single pass over the history.
    priced_bar = F.when(F.isnotnull("close"), F.struct("trade_date", "close"))
    next_priced_bar = F.expr("lead(priced) IGNORE NULLS").over(series.ticker_window())
    is_signal = in_mart() & (F.col("is_breakout_candidate") == 1)
    prices_with_signals = (
        bars.withColumn("priced", priced_bar)
        .withColumn("bar", F.coalesce("priced", next_priced_bar))
        .transform(with_features)
        .select("ticker", "bar.trade_date", "bar.close", is_signal.alias("is_signal"))
        .where(F.col("close") > 0)
    )
    trades = _partition_and_sort_by_ticker(prices_with_signals).mapInPandas(
        partial(kernels.trailing_stop_trades, stop_share=stop_share),
        f"{_BAR_COLUMNS}, last_date date, last_close double, bars_held long, closed boolean",
    )
    exit_close = F.when(F.col("closed"), F.col("last_close"))
    return trades.select(
        "ticker",
        F.col("trade_date").alias("entry_date"),
        F.col("close").alias("entry_close"),
        F.when(F.col("closed"), F.col("last_date")).alias("exit_date"),
        exit_close.alias("exit_close"),
        "bars_held",
        (exit_close / F.col("close") - 1).alias("trade_return"),
    )
