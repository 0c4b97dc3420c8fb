"""Portfolio analytics per watchlist: screening, returns and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.analytics.screens import STANDARD_SCREEN, BreakoutScreen
from barhouse.functions import series
from barhouse.functions.clock import year_month
from barhouse.operators.models import momentum_order, return_rows
from barhouse.operators.ranking import top_per_group
from barhouse.operators.skew import salted_join
from barhouse.operators.watchlists import distinct_memberships
from barhouse.schemas import BAR_KEY

# Each membership joins to its ticker's full history, so use fewer rows per task than usual.
_MEMBERSHIPS_PER_TASK = 10_000

# A loss that exceeds the value at risk by less than this is treated as floating-point noise.
_BREACH_TOLERANCE = 1e-9


def watchlist_screener(
    mart_day: DataFrame, watchlist: DataFrame, screen: BreakoutScreen = STANDARD_SCREEN
) -> DataFrame:
    """Return each watchlist's top breakouts for one mart date. ``momentum_rank`` is market-wide."""
    output_columns = [*BAR_KEY, "close", "return_20d", "vol_20d", "momentum_rank"]
    candidates = mart_day.filter(screen.passes()).select(*output_columns)
    list_candidates = salted_join(
        distinct_memberships(watchlist), candidates, ["ticker"]
    )
    picks = top_per_group(
        list_candidates, ["list_id"], momentum_order(), screen.picks, "list_rank"
    )
    return picks.select("list_id", "list_rank", *output_columns)


def _daily_watchlist_returns(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute each watchlist's mean return per date over the ``members`` with a valid return.

    ``joiners`` counts the members whose first valid return of the month falls on that date, so
    the monthly distinct member count can be computed as a sum.
    """
    month = F.trunc("trade_date", "month")
    is_first_in_month = series.flag(~month.eqNullSafe(series.lag(month)))
    returns = (
        return_rows(bars)
        .filter(F.col("daily_return") > -1)
        .select(*BAR_KEY, "daily_return", is_first_in_month.alias("opens_month"))
    )
    return (
        salted_join(
            distinct_memberships(watchlist),
            returns,
            ["ticker"],
            rows_per_task=_MEMBERSHIPS_PER_TASK,
        )
        .groupBy("list_id", "trade_date")
        .agg(
            F.count("*").alias("members"),
            F.avg("daily_return").alias("list_return"),
            F.sum("opens_month").alias("joiners"),
        )
    )


def watchlist_monthly_returns(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute monthly returns for each watchlist as an equal-weight portfolio rebalanced daily.

    Members without a valid return on a date are excluded from that date's mean.
    """
    return (
        _daily_watchlist_returns(bars, watchlist)
        .groupBy("list_id", F.trunc("trade_date", "month").alias("year_month"))
        .agg(
            F.sum("joiners").alias("members"),
            F.count("*").alias("trading_days"),
            series.compound_returns("list_return").alias("monthly_return"),
        )
        .withColumn("year_month", year_month("year_month"))
    )


def watchlist_value_at_risk(
    bars: DataFrame, watchlist: DataFrame, span: int = 100, tail_size: int = 5
) -> DataFrame:
    """Compute historical value at risk (VaR) and expected shortfall per watchlist and date.

    The tail is the worst ``tail_size`` of the previous ``span`` returns. VaR is the smallest tail
    loss and expected shortfall is the mean tail loss. A ``breach`` is a daily loss exceeding VaR;
    for a well-calibrated estimate, the cumulative ``breach_rate`` approaches ``tail_size / span``.
    Each window partition is bounded by the number of trade dates.
    """
    list_window = Window.partitionBy("list_id").orderBy("trade_date")
    prior_returns = F.collect_list("list_return").over(
        list_window.rowsBetween(-span, -1)
    )
    value_at_risk = -F.element_at("tail", tail_size)
    shortfall = -F.aggregate("tail", F.lit(0.0), lambda acc, x: acc + x) / tail_size
    is_breach = F.col("list_return") < -F.col("value_at_risk") - _BREACH_TOLERANCE
    return (
        _daily_watchlist_returns(bars, watchlist)
        .withColumn("earlier", prior_returns)
        .filter(F.size("earlier") == span)
        .withColumn("tail", F.slice(F.sort_array("earlier"), 1, tail_size))
        .withColumns({"value_at_risk": value_at_risk, "expected_shortfall": shortfall})
        .withColumns(
            {
                "breach": is_breach,
                "breach_rate": F.avg(is_breach.cast("int")).over(list_window),
            }
        )
        .drop("joiners", "earlier", "tail")
    )
