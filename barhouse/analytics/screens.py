"""Stock screens that select breakouts and trading signals for a single trade date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions import series
from barhouse.operators.dedupe import current_bars_by_ticker
from barhouse.operators.models import momentum_order, return_rows
from barhouse.operators.ranking import sorted_report
from barhouse.schemas import BAR_KEY

SCREENER_COLUMNS = (
    *BAR_KEY,
    "close",
    "return_5d",
    "return_20d",
    "return_50d",
    "vol_20d",
    "avg_volume_20d",
    "pct_of_20d_high",
    "momentum_rank",
)

_TREND_SPAN = 20
_VOLATILITY_SPAN = 30

# Number of recent closes per ticker needed to compute a trading signal, in addition to the peak.
SIGNAL_CLOSES = _VOLATILITY_SPAN + 1


@dataclass(frozen=True)
class BreakoutScreen:
    """Screening thresholds for mart rows and the maximum number of picks per date or watchlist."""

    min_return: float = 0.05
    max_volatility: float = 0.5
    picks: int = 20

    def passes(self) -> Column:
        """Build a predicate for high-volume breakouts within the return and volatility limits."""
        return (
            (F.col("is_breakout_candidate") == 1)
            & (F.col("is_volume_spike") == 1)
            & (F.col("return_20d") > self.min_return)
            & (F.col("vol_20d") < self.max_volatility)
        )


STANDARD_SCREEN = BreakoutScreen()


def latest_date(df: DataFrame) -> Column:
    """Return the latest trade date across all tickers as a scalar subquery."""
    return df.agg(F.max("trade_date")).scalar()


def select_top_breakouts(
    mart_day: DataFrame, screen: BreakoutScreen = STANDARD_SCREEN
) -> DataFrame:
    """Select the top rows that pass the screen for one mart date, highest momentum first."""
    candidates = mart_day.filter(screen.passes()).select(*SCREENER_COLUMNS)
    return candidates.orderBy(*momentum_order()).limit(screen.picks)


def daily_screener(
    mart: DataFrame, screen: BreakoutScreen = STANDARD_SCREEN
) -> DataFrame:
    """Return the top breakouts for the mart's latest date."""
    return select_top_breakouts(
        mart.filter(F.col("trade_date") == latest_date(mart)), screen
    )


def _last_day_indicators(bars: DataFrame, peak: str) -> DataFrame:
    """Compute trend, volatility, drawdown and volume metrics for each ticker's latest return row.

    Only one row per ticker is needed, so conditional aggregates replace sliding windows.
    """

    def value_if_recent(name: str, span: int) -> Column:
        return F.when(F.col("age") < span, F.col(name))

    def pct_change_from(baseline: Column) -> Column:
        return F.round(series.relative_change(close, baseline) * 100, 2)

    close = F.max(value_if_recent("close", 1))
    volume = F.max(value_if_recent("volume", 1))
    average_close = F.avg(value_if_recent("close", _TREND_SPAN))
    average_volume = F.avg(value_if_recent("volume", _TREND_SPAN))
    stddev = F.stddev_samp(value_if_recent("daily_return", _VOLATILITY_SPAN))
    return (
        return_rows(bars)
        .withColumn(
            "age", F.count("*").over(series.unbounded_window()) - series.row_number()
        )
        .groupBy("ticker")
        .agg(
            F.max("trade_date").alias("trade_date"),
            close.alias("close"),
            volume.alias("volume"),
            average_close.alias("ma_20"),
            pct_change_from(average_close).alias("pct_from_m20"),
            F.round(stddev * 100, 2).alias("vol_30_pct"),
            pct_change_from(F.max(peak)).alias("drawdown"),
            average_volume.alias("avg_vol_20"),
            F.try_divide(volume, average_volume).alias("vol_ratio"),
            F.count("*").alias("history"),
        )
        .filter(F.col("history") >= _VOLATILITY_SPAN)
        .drop("history")
    )


def trading_signals(
    bars: DataFrame,
    as_of: date | Column,
    max_drawdown_pct: float = 5,
    min_volume_ratio: float = 1.5,
    peak: str = "close",
) -> DataFrame:
    """Find tickers trading above their 20-day moving average, near their peak and on high volume.

    Results are sorted by descending volume ratio. Percentages are rounded to two decimals before
    filtering. If ``bars`` covers only recent history, set ``peak`` to the column that holds each
    ticker's peak close.
    """
    signals = _last_day_indicators(
        bars.filter(F.col("trade_date") <= as_of), peak
    ).filter(
        (F.col("trade_date") == as_of)
        & F.isnotnull("vol_30_pct")
        & (F.col("pct_from_m20") > 0)
        & (F.col("drawdown") > -max_drawdown_pct)
        & (F.col("vol_ratio") > min_volume_ratio)
    )
    return sorted_report(signals, F.desc("vol_ratio"), "ticker")


def trading_signals_on_date(prices: DataFrame, as_of: date) -> DataFrame:
    """Compute :func:`trading_signals` for a past date from raw prices. Later dates are not read."""
    return trading_signals(
        current_bars_by_ticker(prices.filter(F.col("trade_date") <= as_of)), as_of
    )
