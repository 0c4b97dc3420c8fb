"""Indicators, rankings and streaks over the current bars."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barhouse.analytics import (
    candles,
    drawdowns,
    rankings,
    returns,
    rolling,
    sequential,
    streaks,
    volume,
)
from barhouse.queries.common import read_bars, read_histories
from barhouse.sources.inputs import Inputs

# Default months for the returns pivot, mapped to their output column names.
REPORT_MONTHS = {
    "2025-12": "Dec25",
    "2026-01": "Jan26",
    "2026-02": "Feb26",
    "2026-03": "March26",
}


def top_daily_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's three largest open-to-close gains of at least 5%."""
    return rankings.top_daily_gainers(read_bars(spark, data_dir))


def numbered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each ticker's bars in date order."""
    return rankings.numbered_history(read_histories(spark, data_dir))


def highest_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's three highest-volume days."""
    return rankings.highest_volume_days(read_histories(spark, data_dir))


def lowest_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's three lowest-volume days, excluding days with missing volume."""
    return rankings.lowest_volume_days(read_histories(spark, data_dir))


def most_volatile_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most volatile ticker of each month."""
    return rankings.most_volatile_monthly(read_histories(spark, data_dir))


def most_volatile_monthly_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most volatile ticker, requiring at least 15 trading days that month."""
    return rankings.most_volatile_monthly_robust(read_histories(spark, data_dir))


def top_trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tickers with the highest trailing 40-day return."""
    return rankings.top_trailing_returns(read_histories(spark, data_dir))


def moving_average_recent(
    spark: SparkSession, data_dir: str, today: date = date(2026, 6, 30)
) -> DataFrame:
    """Compute the 7-day moving average of the close within the last 30 calendar days."""
    return rolling.moving_average_recent(read_bars(spark, data_dir), today)


def moving_average_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-day moving average of the close, null until the window has seven bars."""
    return rolling.moving_average_strict(read_histories(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which the 10-day moving average crosses the 50-day moving average."""
    return rolling.moving_average_crossovers(read_histories(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-day exponential moving averages, the MACD and its signal line."""
    return sequential.exponential_averages(read_histories(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day rolling volatility, allowing partial windows."""
    return rolling.rolling_volatility(read_histories(spark, data_dir))


def rolling_volatility_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day rolling volatility, null until the window has 30 returns."""
    return rolling.rolling_volatility_strict(read_histories(spark, data_dir))


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's drawdown from the ticker's running maximum close."""
    return drawdowns.drawdown(read_histories(spark, data_dir))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawdown of at least 5% from a peak, with its trough and recovery."""
    return drawdowns.drawdown_episodes(read_histories(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which volume exceeds twice its 20-day average."""
    return volume.volume_spikes(read_histories(spark, data_dir))


def volume_spikes_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with volume above 1.85 times its 20-day average, requiring a full window."""
    return volume.volume_spikes_strict(read_histories(spark, data_dir))


def volume_spike_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the volume ratio across all tickers."""
    return volume.volume_spike_percentiles(read_histories(spark, data_dir))


def approx_spike_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the volume ratio per month and overall."""
    return volume.approx_spike_percentiles(read_histories(spark, data_dir))


def rising_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that complete three consecutive days of strictly increasing volume."""
    return volume.rising_volume_days(read_histories(spark, data_dir))


def rising_volume_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more consecutive volume increases."""
    return streaks.rising_volume_streaks(read_histories(spark, data_dir))


def down_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of five or more consecutive down days."""
    return streaks.down_streaks(read_histories(spark, data_dir))


def big_move_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of four or more consecutive days that each move more than 2%."""
    return streaks.big_move_streaks(read_histories(spark, data_dir))


def longest_win_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's longest streak of higher closes."""
    return streaks.longest_win_streak(read_histories(spark, data_dir))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's compounded return per calendar month."""
    return returns.monthly_returns(read_histories(spark, data_dir))


def monthly_returns_pivot(
    spark: SparkSession, data_dir: str, months: Mapping[str, str] = REPORT_MONTHS
) -> DataFrame:
    """Pivot each ticker's monthly returns into one column per month in ``months``."""
    return returns.monthly_returns_pivot(read_histories(spark, data_dir), months)


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly and monthly candles."""
    return candles.period_candles(read_histories(spark, data_dir))


def intraday_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled five-minute candles with the day's running VWAP."""
    return candles.intraday_chart(Inputs(spark, data_dir).trade_ticks)
