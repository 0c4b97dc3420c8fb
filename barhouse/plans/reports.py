"""Run reports on the warehouse's price table and publish them under the same root."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.analytics import (
    drawdowns,
    rankings,
    returns,
    rolling,
    screens,
    streaks,
    volume,
)
from barhouse.operators.dedupe import current_bars, current_bars_by_ticker
from barhouse.plans import signals
from barhouse.plans.warehouse import Warehouse
from barhouse.sources.scratch import scratch_scope

_PIVOT_MONTHS = 4

# Running reports concurrently keeps the cluster busy while one finishes its last tasks.
_MAX_CONCURRENT_REPORTS = 4


@dataclass(frozen=True)
class ReportDates:
    """Date parameters for the reports that need them.

    ``day`` is the historical date to screen and defaults to ``today``. ``months`` maps each pivot
    month to its column name and defaults to the last four months, including the current one.
    """

    today: date
    day: date | None = None
    months: Mapping[str, str] | None = None

    def pivot_months(self) -> Mapping[str, str]:
        """Return ``months`` if set, otherwise the default months in chronological order."""
        days = [self.today]
        while len(days) < _PIVOT_MONTHS:
            days.insert(0, days[0].replace(day=1) - timedelta(days=1))
        return self.months or {f"{day:%Y-%m}": f"{day:%b%y}" for day in days}


Report = Callable[[DataFrame, ReportDates], DataFrame]


def _wrap_undated_reports(
    *reports: Callable[[DataFrame], DataFrame]
) -> dict[str, Report]:
    return {
        report.__name__: lambda bars, _, func=report: func(bars) for report in reports
    }


# These reports read a subset of dates or process each date independently, so they do not need
# the bars partitioned by ticker.
_REPORTS_BY_DATE: dict[str, Report] = {
    **_wrap_undated_reports(rankings.top_daily_gainers),
    "moving_average_recent": lambda bars, dates: rolling.moving_average_recent(
        bars, dates.today
    ),
    "trading_signals_on_date": lambda bars, dates: screens.trading_signals(
        bars, dates.day or dates.today
    ),
}

REPORTS: dict[str, Report] = {
    **_REPORTS_BY_DATE,
    **_wrap_undated_reports(
        rankings.numbered_history,
        rankings.highest_volume_days,
        rankings.lowest_volume_days,
        rankings.most_volatile_monthly,
        rankings.most_volatile_monthly_robust,
        rankings.top_trailing_returns,
        rolling.moving_average_strict,
        rolling.rolling_volatility,
        rolling.rolling_volatility_strict,
        drawdowns.drawdown,
        volume.volume_spikes,
        volume.volume_spikes_strict,
        volume.volume_spike_percentiles,
        volume.rising_volume_days,
        streaks.down_streaks,
        streaks.big_move_streaks,
        streaks.rising_volume_streaks,
        streaks.longest_win_streak,
        returns.monthly_returns,
    ),
    "monthly_returns_pivot": lambda bars, dates: (
        returns.monthly_returns_pivot(bars, dates.pivot_months())
    ),
    "trading_signals_latest": lambda bars, _: (
        screens.trading_signals(bars, screens.latest_date(bars))
    ),
}

# Tables are unordered, so publishing skips the global sort that would reshuffle every bar.
PUBLISHED_REPORTS = REPORTS | {
    "numbered_history": lambda bars, _: rankings.numbered_closes(bars)
}


def run_report(warehouse: Warehouse, name: str, dates: ReportDates) -> DataFrame:
    """Run one of the :data:`REPORTS` on the current price table without modifying it.

    Uses the monthly summaries and the ticker-bucketed histories if they are up to date.
    """
    if name == "trading_signals_latest" and signals.has_current_summaries(warehouse):
        return signals.latest_signals(warehouse)
    if name not in _REPORTS_BY_DATE and warehouse.histories.is_current():
        return REPORTS[name](warehouse.histories.read(), dates)
    deduplicate = current_bars if name in _REPORTS_BY_DATE else current_bars_by_ticker
    return REPORTS[name](deduplicate(warehouse.prices.read()), dates)


def _folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/published/{name}"


def ensure_bucketed_histories(warehouse: Warehouse) -> DataFrame:
    """Return the current bars bucketed by ticker, rebuilding them if any price has changed."""
    if not warehouse.histories.is_current():
        warehouse.histories.replace(warehouse.prices.read())
    return warehouse.histories.read()


def publish_reports(warehouse: Warehouse, dates: ReportDates) -> None:
    """Overwrite each report's table under ``published``.

    All reports read the same ticker-bucketed prices, so the bars are shuffled only once.
    """
    spark = warehouse.spark
    bars = ensure_bucketed_histories(warehouse)

    def publish(name: str) -> None:
        with scratch_scope(spark):
            PUBLISHED_REPORTS[name](bars, dates).write.mode("overwrite").parquet(
                _folder(warehouse, name)
            )

    with ThreadPoolExecutor(_MAX_CONCURRENT_REPORTS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(publish), name)
            for name in PUBLISHED_REPORTS
        ]
    for future in futures:
        future.result()


def read_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the most recently published version of a report."""
    return warehouse.spark.read.parquet(_folder(warehouse, name))


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return counts and totals for each published numeric column, for downstream reconciliation."""
    totals = (_totals(name, read_report(warehouse, name)) for name in REPORTS)
    return reduce(DataFrame.union, totals)


def _totals(name: str, report: DataFrame) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(column).alias("value_count"),
            F.coalesce(F.sum(F.abs(column).cast("double")), F.lit(0.0)).alias(
                "abs_total"
            ),
        )
        for column, dtype in report.dtypes
        if dtype in ("int", "bigint", "double")
    )
    max_dates = F.array(
        *(F.max(column) for column, dtype in report.dtypes if dtype == "date")
    )
    summary = report.agg(
        F.array(*column_stats).alias("columns"),
        F.array_max(max_dates.cast("array<date>")).alias("latest_date"),
    )
    return summary.select(
        F.lit(name).alias("report"), F.inline("columns"), "latest_date"
    )
