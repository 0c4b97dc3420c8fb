"""Calendar-month returns, and alpha and beta relative to the market."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions import series
from barhouse.functions.clock import year_month
from barhouse.operators.models import return_rows
from barhouse.operators.ranking import sorted_report
from barhouse.schemas import BAR_KEY

# A daily return outside these bounds is far more likely to be a stock split than a price move.
PLAUSIBLE_RETURNS = (-0.3, 0.5)


def _compound_monthly_returns(bars: DataFrame) -> DataFrame:
    return (
        return_rows(bars)
        .groupBy("ticker", F.trunc("trade_date", "month").alias("month"))
        .agg(series.compound_returns("daily_return").alias("monthly_return"))
        .select("ticker", year_month("month").alias("year_month"), "monthly_return")
    )


def monthly_returns(bars: DataFrame) -> DataFrame:
    """Compound each ticker's daily returns by month, skipping returns of -100%."""
    return sorted_report(_compound_monthly_returns(bars), "ticker", "year_month")


def monthly_returns_pivot(bars: DataFrame, months: Mapping[str, str]) -> DataFrame:
    """Pivot returns by month. ``months`` maps a month like ``2026-02`` to its column name."""
    return (
        _compound_monthly_returns(bars)
        .groupBy("ticker")
        .pivot("year_month", list(months))
        .agg(F.first("monthly_return"))
        .withColumnsRenamed(dict(months))
    )


def ticker_beta(bars: DataFrame, min_observations: int = 60) -> DataFrame:
    """Regress each ticker's daily returns on the equal-weight market return for beta and alpha."""
    returns = (
        return_rows(bars)
        .filter(F.col("daily_return").between(*PLAUSIBLE_RETURNS))
        .select(*BAR_KEY, "daily_return")
    )
    market_returns = returns.groupBy("trade_date").agg(
        F.avg("daily_return").alias("market")
    )
    has_market_variance = F.min("market") < F.max("market")
    # Market returns have one row per date, so they are small enough to broadcast.
    return (
        returns.join(F.broadcast(market_returns), "trade_date")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("observations"),
            F.when(has_market_variance, F.regr_slope("daily_return", "market")).alias(
                "beta"
            ),
            F.when(
                has_market_variance, F.regr_intercept("daily_return", "market")
            ).alias("alpha"),
        )
        .filter(F.col("observations") >= min_observations)
    )
