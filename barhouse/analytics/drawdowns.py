"""Drawdowns from each ticker's running maximum close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions import series
from barhouse.schemas import BAR_KEY


def drawdown(bars: DataFrame) -> DataFrame:
    """Compute each bar's percentage drawdown from the running maximum close (0 at a peak)."""
    return bars.select(
        *BAR_KEY,
        "close",
        F.max("close").over(series.expanding_window()).alias("rolling_max"),
    ).withColumn(
        "drawdown", series.relative_change(F.col("close"), F.col("rolling_max")) * 100
    )


def drawdown_episodes(bars: DataFrame, min_drawdown_pct: float = 5) -> DataFrame:
    """Find drawdown episodes with a peak-to-trough decline of at least ``min_drawdown_pct``.

    An episode runs from the bar after the peak until the close recovers to that peak. Ongoing
    episodes have a null ``recovery_date``. Bars without a positive close are ignored.
    """
    at_peak = F.col("close") >= F.col("rolling_max")
    peak_date = F.max(F.when(at_peak, F.col("trade_date"))).over(
        series.expanding_window()
    )
    # Aggregate to one row per episode and distinct close to avoid ties when selecting the trough.
    price_levels = (
        drawdown(bars.filter(F.col("close") > 0))
        .withColumns({"peak_date": peak_date, "next_date": series.lead("trade_date")})
        .filter(~at_peak)
        .groupBy("ticker", "peak_date", "rolling_max", "close", "drawdown")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.max_by("next_date", "trade_date").alias("next_date"),
            F.count("*").alias("bars"),
        )
    )
    return (
        price_levels.groupBy("ticker", "peak_date")
        .agg(
            F.max("rolling_max").alias("peak_close"),
            F.min_by("first_date", "close").alias("trough_date"),
            F.min("close").alias("trough_close"),
            F.min("drawdown").alias("max_drawdown"),
            F.sum("bars").alias("bars_under_water"),
            F.max_by("next_date", "last_date").alias("recovery_date"),
        )
        .filter(F.col("max_drawdown") <= -min_drawdown_pct)
    )
