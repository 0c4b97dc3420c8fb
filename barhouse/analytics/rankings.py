"""Top-N rankings by day, month and ticker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions import series
from barhouse.operators.models import return_rows
from barhouse.operators.ranking import sorted_report, top_per_group
from barhouse.schemas import BAR_KEY


def top_daily_gainers(bars: DataFrame, count: int = 3, min_pct: float = 5) -> DataFrame:
    """Return each date's top open-to-close gains of at least ``min_pct``, to two decimals."""
    gain_pct = series.relative_change(F.col("close"), F.col("open")) * 100
    # Decimal rounding is slow, so first filter out bars that cannot round up to the threshold.
    gainers = (
        bars.filter(gain_pct > min_pct - 0.01)
        .select(*BAR_KEY, F.round(gain_pct, 2).alias("returns"))
        .filter(F.col("returns") >= min_pct)
    )
    ranked = top_per_group(
        gainers, ["trade_date"], [F.desc("returns"), "ticker"], count, "rank"
    )
    return ranked.orderBy("trade_date", "rank")


def numbered_closes(bars: DataFrame) -> DataFrame:
    """Return each ticker's closes with a 1-based row number in date order."""
    return bars.select(*BAR_KEY, "close", series.row_number().alias("row_num"))


def numbered_history(bars: DataFrame) -> DataFrame:
    """Return the numbered closes sorted by ticker and date."""
    return numbered_closes(bars).orderBy(*BAR_KEY)


def _rank_volume_days(bars: DataFrame, order: Column, count: int) -> DataFrame:
    volumes = bars.select(*BAR_KEY, "volume")
    ranked = top_per_group(volumes, ["ticker"], [order, "trade_date"], count, "rank")
    return sorted_report(ranked, "ticker", "rank")


def highest_volume_days(bars: DataFrame, count: int = 3) -> DataFrame:
    """Return each ticker's highest-volume days, with nulls last and ties broken by earlier date."""
    return _rank_volume_days(bars, F.desc_nulls_last("volume"), count)


def lowest_volume_days(bars: DataFrame, count: int = 3) -> DataFrame:
    """Return each ticker's lowest-volume days, excluding zero and null volumes."""
    return _rank_volume_days(bars.filter(F.col("volume") != 0), F.asc("volume"), count)


def _monthly_volatility(returns: DataFrame) -> DataFrame:
    return returns.groupBy(
        "ticker", F.year("trade_date").alias("yr"), F.month("trade_date").alias("mo")
    ).agg(
        (F.stddev_samp("daily_return") * 100).alias("volatility"),
        F.count("*").alias("trading_days"),
    )


def _most_volatile_per_month(volatilities: DataFrame) -> DataFrame:
    order = [F.desc_nulls_last("volatility"), "ticker"]
    return top_per_group(volatilities, ["yr", "mo"], order, 1, "rnk").orderBy(
        "yr", "mo"
    )


def most_volatile_monthly(bars: DataFrame) -> DataFrame:
    """Return each month's ticker with the highest return volatility, compared to two decimals."""
    monthly_stats = _monthly_volatility(
        return_rows(bars).filter(F.isnotnull("daily_return"))
    )
    return _most_volatile_per_month(
        monthly_stats.select(
            "ticker", "yr", "mo", F.round("volatility", 2).alias("volatility")
        )
    )


def most_volatile_monthly_robust(bars: DataFrame, min_days: int = 15) -> DataFrame:
    """Return each month's most volatile ticker with at least ``min_days`` trading days."""
    monthly_stats = _monthly_volatility(return_rows(bars))
    return _most_volatile_per_month(
        monthly_stats.filter(F.col("trading_days") >= min_days)
    )


def top_trailing_returns(bars: DataFrame, span: int = 40, count: int = 5) -> DataFrame:
    """Return the top tickers by cumulative return over their last ``span`` return rows.

    Tickers that have stopped trading are ranked on their last available rows. Tickers with
    insufficient history have a null return and sort last.
    """
    return (
        return_rows(bars)
        .withColumn("first_close", series.lag("close", span - 1))
        .groupBy("ticker")
        .agg(
            F.max_by("close", "trade_date").alias("last_close"),
            F.max_by("first_close", "trade_date").alias("first_close"),
        )
        .withColumn(
            "cum_return", series.growth(F.col("last_close"), F.col("first_close"))
        )
        .orderBy(F.desc_nulls_last("cum_return"), "ticker")
        .limit(count)
    )
