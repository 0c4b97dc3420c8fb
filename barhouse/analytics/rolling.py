"""Moving averages and rolling volatility.

Non-strict indicators allow partial window frames. Strict indicators are null until the frame is
full, as on trading platforms. In both, nulls count toward the frame size but are not aggregated.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions import series
from barhouse.operators.models import return_rows, with_metrics
from barhouse.schemas import BAR_KEY

# Averages within this relative tolerance are treated as equal, to ignore floating-point noise.
_CROSSOVER_TOLERANCE = 1e-9


def moving_average_recent(
    bars: DataFrame, today: date, span: int = 7, days: int = 30
) -> DataFrame:
    """Compute the non-strict moving average close using only the last ``days`` calendar days."""
    average = F.avg("close").over(series.trailing_window(span))
    return bars.filter(F.col("trade_date") >= today - timedelta(days=days)).select(
        *BAR_KEY, "close", average.alias(f"moving_average_{span}_day")
    )


def moving_average_strict(bars: DataFrame, span: int = 7) -> DataFrame:
    """Compute the strict moving average close for every bar."""
    average = series.over_full_frame(F.avg("close"), span)
    return bars.select(*BAR_KEY, "close", average.alias(f"{span}day_moving_average"))


def _volatility(bars: DataFrame, stddev: Column) -> DataFrame:
    return return_rows(bars).select(
        *BAR_KEY, "close", "daily_return", (stddev * 100).alias("daily_volatility")
    )


def rolling_volatility(bars: DataFrame, span: int = 30) -> DataFrame:
    """Compute non-strict rolling volatility of daily returns in percent, dropping null results."""
    stddev = F.stddev_samp("daily_return").over(series.trailing_window(span))
    return _volatility(bars, stddev).filter(F.isnotnull("daily_volatility"))


def rolling_volatility_strict(bars: DataFrame, span: int = 30) -> DataFrame:
    """Compute strict rolling volatility of daily returns in percent for every return row."""
    return _volatility(
        bars, series.over_full_frame(F.stddev_samp("daily_return"), span)
    )


def moving_average_crossovers(
    bars: DataFrame, fast: int = 10, slow: int = 50
) -> DataFrame:
    """Find the dates on which the fast moving average crosses the slow one.

    Dates where the averages are equal are skipped, so each ticker's crossover directions alternate.
    """
    fast_name, slow_name = f"ma_{fast}", f"ma_{slow}"
    spread = F.col(fast_name) - F.col(slow_name)
    tolerance = F.abs(slow_name) * _CROSSOVER_TOLERANCE
    direction = F.when(spread > tolerance, "up").when(spread < -tolerance, "down")
    return (
        with_metrics(bars, (fast, slow))
        .withColumn("direction", F.when(series.row_number() >= slow, direction))
        .filter(F.isnotnull("direction"))
        .withColumn("crossed", F.col("direction") != series.lag("direction"))
        .filter("crossed")
        .select(*BAR_KEY, "direction", "close", fast_name, slow_name)
    )
