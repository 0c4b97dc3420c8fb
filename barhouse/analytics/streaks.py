"""Streaks of consecutive bars that meet a condition. Missing sessions do not break a streak."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions import series
from barhouse.operators.models import return_rows
from barhouse.operators.ranking import sorted_report

# The smallest percentage change that does not round to 0.00.
_ROUNDING_THRESHOLD_PCT = 0.005


def find_streaks(df: DataFrame, condition: Column) -> DataFrame:
    """Return one row per maximal streak of a ticker's rows that satisfy ``condition``.

    Uses the gaps-and-islands pattern: ``streak_group`` is a running count of the ticker's
    non-matching rows, so it is constant within a streak. The aggregation reuses the window's
    partitioning and adds no shuffle.
    """
    return (
        df.withColumn("_matches", series.flag(condition))
        .withColumn(
            "streak_group",
            F.sum(1 - F.col("_matches")).over(series.expanding_window()).cast("int"),
        )
        .filter(F.col("_matches") == 1)
        .groupBy("ticker", "streak_group")
        .agg(
            F.count("*").alias("streak_length"),
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
        )
    )


def _find_long_streaks(df: DataFrame, condition: Column, min_length: int) -> DataFrame:
    streaks = find_streaks(df, condition).filter(F.col("streak_length") >= min_length)
    return sorted_report(streaks, "ticker", "start_date")


def down_streaks(bars: DataFrame, min_length: int = 5) -> DataFrame:
    """Find streaks of falling closes. A decline that rounds to 0.00% ends the streak."""
    is_down_day = F.col("daily_return") * 100 <= -_ROUNDING_THRESHOLD_PCT
    return _find_long_streaks(return_rows(bars), is_down_day, min_length)


def big_move_streaks(
    bars: DataFrame, min_move: float = 0.02, min_length: int = 4
) -> DataFrame:
    """Find streaks of days whose absolute return exceeds ``min_move``."""
    return _find_long_streaks(
        return_rows(bars), F.abs("daily_return") > min_move, min_length
    )


def rising_volume_streaks(bars: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of rising volume. Relative change from zero is undefined and ends the streak."""
    lagged = bars.withColumn("prev_volume", series.lag("volume"))
    is_rising = series.relative_change(F.col("volume"), F.col("prev_volume")) > 0
    return _find_long_streaks(
        lagged.filter(F.isnotnull("prev_volume")), is_rising, min_length
    )


def longest_win_streak(bars: DataFrame) -> DataFrame:
    """Return each ticker's longest streak of higher closes, omitting tickers that never rose."""
    win_streaks = find_streaks(return_rows(bars), F.col("close") > F.col("prev_close"))
    longest = win_streaks.groupBy("ticker").agg(
        F.max("streak_length").alias("max_streak")
    )
    return sorted_report(longest, F.desc("max_streak"), "ticker")
