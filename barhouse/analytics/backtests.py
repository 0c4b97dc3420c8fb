"""Historical backtests of the breakout screener and the momentum ranking."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.analytics.screens import STANDARD_SCREEN, BreakoutScreen
from barhouse.functions import series
from barhouse.functions.clock import year_month
from barhouse.operators.models import momentum_order, unranked_mart
from barhouse.operators.ranking import top_per_group, with_position
from barhouse.schemas import BAR_KEY
from barhouse.sources.scratch import stage

_SWEEP_COLUMNS = ("min_return_pct", "max_vol_pct", "min_volume_pct")


def _build_mart_with_forward_returns(bars: DataFrame) -> DataFrame:
    """Build mart rows with forward returns in a single pass over each ticker's bars."""
    return unranked_mart(
        bars.withColumns(
            {f"forward_{span}d": series.forward_return(span) for span in (5, 20)}
        )
    )


def screener_backtest(
    bars: DataFrame, screen: BreakoutScreen = STANDARD_SCREEN
) -> DataFrame:
    """Return the screener's picks for every date with their 5- and 20-bar forward returns."""
    candidates = _build_mart_with_forward_returns(bars).filter(screen.passes())
    return top_per_group(
        candidates, ["trade_date"], momentum_order(), screen.picks, "pick_rank"
    ).select(
        "trade_date",
        "pick_rank",
        "ticker",
        "close",
        "return_20d",
        "forward_5d",
        "forward_20d",
    )


def _compute_holdings(picks: DataFrame, dates: DataFrame, hold_days: int) -> DataFrame:
    """Compute each picked ticker's daily ``weight`` (null on the exit day) and its ``change``."""
    pick_weight = 1 / hold_days / F.count("*").over(Window.partitionBy("trade_date"))
    age = F.col("age")
    weight_change = F.when(age == 1, F.col("stake")).when(
        age > hold_days, -F.col("stake")
    )
    return (
        picks.join(dates, "trade_date")
        .withColumn("stake", pick_weight)
        .withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(hold_days + 1))))
        .groupBy("ticker", (F.col("day") + age).alias("day"))
        .agg(
            F.sum(F.when(age <= hold_days, F.col("stake"))).alias("weight"),
            F.sum(weight_change).alias("change"),
        )
        .join(dates, "day")
    )


def screener_portfolio(
    picks: DataFrame, adjusted_bars: DataFrame, hold_days: int = 5
) -> DataFrame:
    """Compute the daily performance of holding ``picks`` for the next ``hold_days`` trade dates.

    Each date's picks split 1 / ``hold_days`` of the capital equally; cash earns no return.
    Returns use consecutive positive closes in the split-adjusted ``adjusted_bars`` and exclude
    transaction costs. A screen picks only a few tickers per date, so the sizes of the holdings
    and the result are bounded by the number of trade dates.
    """
    date_window = Window.orderBy("trade_date")
    dates = adjusted_bars.select("trade_date").distinct()
    dates = stage(dates.withColumn("day", F.row_number().over(date_window)))
    holdings = stage(_compute_holdings(picks.select(*BAR_KEY), dates, hold_days))
    returns = (
        adjusted_bars.join(
            F.broadcast(holdings.select("ticker")), "ticker", "left_semi"
        )
        .filter(F.col("close") > 0)
        .select(
            *BAR_KEY, series.growth(F.col("close"), series.lag("close")).alias("gain")
        )
    )
    daily_stats = (
        dates.join(holdings, "trade_date", "left")
        .join(returns, list(BAR_KEY), "left")
        .groupBy("trade_date")
        .agg(
            F.count("weight").alias("positions"),
            F.sum("weight").alias("invested"),
            F.sum(F.abs("change")).alias("turnover"),
            F.sum(F.col("weight") * F.col("gain")).alias("portfolio_return"),
        )
        .fillna(0.0)
        .withColumn(
            "equity", F.product(1 + F.col("portfolio_return")).over(date_window)
        )
    )
    peak = F.max("equity").over(date_window)
    return daily_stats.withColumn(
        "drawdown", series.relative_change(F.col("equity"), peak) * 100
    )


def _tightest_min_threshold(value: Column, min_pcts: Sequence[int]) -> Column:
    return F.coalesce(
        *(F.when(value > pct / 100, pct) for pct in sorted(min_pcts, reverse=True))
    )


def _tightest_max_threshold(value: Column, max_pcts: Sequence[int]) -> Column:
    return F.coalesce(*(F.when(value < pct / 100, pct) for pct in sorted(max_pcts)))


def screener_threshold_sweep(
    bars: DataFrame,
    min_return_pcts: Sequence[int] = (0, 5, 10, 20),
    max_vol_pcts: Sequence[int] = (2, 5, 50),
    min_volume_pcts: Sequence[int] = (100, 150, 185, 200),
) -> DataFrame:
    """Compute the signal count, mean forward return and hit rate per threshold combination.

    Breakouts are pre-aggregated by the tightest thresholds they pass. Only those few aggregates
    are crossed with the parameter grid, so history is scanned once regardless of grid size.
    """
    volume_ratio = F.try_divide("volume", "avg_volume_20d")
    buckets = (
        _build_mart_with_forward_returns(bars)
        .filter((F.col("is_breakout_candidate") == 1) & F.isnotnull("forward_5d"))
        .groupBy(
            _tightest_min_threshold(F.col("return_20d"), min_return_pcts).alias(
                "return_floor"
            ),
            _tightest_max_threshold(F.col("vol_20d"), max_vol_pcts).alias(
                "vol_ceiling"
            ),
            _tightest_min_threshold(volume_ratio, min_volume_pcts).alias(
                "volume_floor"
            ),
        )
        .agg(
            F.count("*").alias("breakouts"),
            F.sum("forward_5d").alias("gain"),
            F.count_if(F.col("forward_5d") > 0).alias("hits"),
        )
    )
    # An all-null row matches no combination but keeps the grid in the result if history is empty.
    placeholder_row = bars.sparkSession.range(1, numPartitions=1).drop("id")
    grid = F.array(
        *(
            F.struct(
                *(
                    F.lit(pct).alias(name)
                    for name, pct in zip(_SWEEP_COLUMNS, thresholds)
                )
            )
            for thresholds in itertools.product(
                min_return_pcts, max_vol_pcts, min_volume_pcts
            )
        )
    )
    passes = (
        (F.col("return_floor") >= F.col("min_return_pct"))
        & (F.col("vol_ceiling") <= F.col("max_vol_pct"))
        & (F.col("volume_floor") >= F.col("min_volume_pct"))
    )
    signals, gain, hits = (
        F.sum(F.when(passes, F.col(c))) for c in ("breakouts", "gain", "hits")
    )
    return (
        buckets.unionByName(placeholder_row, allowMissingColumns=True)
        .select("*", F.inline(F.array_distinct(grid)))
        .groupBy(*_SWEEP_COLUMNS)
        .agg(
            F.coalesce(signals, F.lit(0)).alias("signals"),
            (gain / signals).alias("mean_forward_5d"),
            (hits / signals).alias("hit_rate"),
        )
    )


def momentum_decile_returns(bars: DataFrame) -> DataFrame:
    """Summarize 5-bar forward returns by month and daily momentum decile."""
    returns = _build_mart_with_forward_returns(bars).select(
        *BAR_KEY, "return_20d", "forward_5d"
    )
    decile = F.floor(10 * (F.col("position") - 1) / F.col("group_size")) + 1
    return (
        with_position(returns, ["trade_date"], momentum_order())
        .groupBy(
            F.trunc("trade_date", "month").alias("year_month"),
            decile.cast("int").alias("decile"),
        )
        .agg(
            F.count("forward_5d").alias("observations"),
            F.avg("forward_5d").alias("mean_forward_5d"),
            F.avg((F.col("forward_5d") > 0).cast("int")).alias("hit_rate"),
        )
        .withColumn("year_month", year_month("year_month"))
    )
