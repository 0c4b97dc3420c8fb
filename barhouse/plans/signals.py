"""Compute the latest trading signals from monthly summaries and recent bars, with no full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.analytics.screens import SIGNAL_CLOSES, trading_signals
from barhouse.operators import merge
from barhouse.operators.dedupe import current_bars, current_bars_by_ticker
from barhouse.operators.summaries import (
    MONTH_KEY,
    merge_summaries,
    month_start,
    month_summaries,
)
from barhouse.plans.stale import TickerSpans
from barhouse.plans.warehouse import Warehouse, frees_scratch
from barhouse.sources.scratch import stage


@frees_scratch
def refresh_summaries(warehouse: Warehouse) -> None:
    """Recompute the summary of each ticker and month with a price change, or all on the first run.

    A month is always recomputed from its bars, so a corrected or deleted peak is not retained.
    """
    prices = warehouse.prices
    table = warehouse.summaries
    backlog = warehouse.summaries_backlog
    if backlog.covers_everything() or table.is_new():
        table.replace(month_summaries(current_bars_by_ticker(prices.read())))
    elif backlog.is_empty():
        return
    else:
        changed_months = stage(
            backlog.entries().select("ticker", month_start()).distinct()
        )
        spans = TickerSpans.of_changes(changed_months, "month_start")
        price_rows, existing = (
            df.join(changed_months, [*MONTH_KEY], "left_semi")
            for df in (spans.read(prices).select("*", month_start()), spans.read(table))
        )
        recomputed = stage(
            month_summaries(current_bars(price_rows.drop("month_start")))
        )
        table.apply(merge.compute_changes(existing, recomputed, MONTH_KEY))
    backlog.clear()


def has_current_summaries(warehouse: Warehouse) -> bool:
    """Return whether the summaries exist and no price has changed since their last refresh."""
    return (
        not warehouse.summaries.is_new() and warehouse.summaries_backlog.is_caught_up()
    )


def latest_signals(warehouse: Warehouse) -> DataFrame:
    """Return the trading signals for the latest stored date. The summaries must be up to date."""
    day = F.lit(warehouse.prices.latest()).cast("date")
    ticker_summaries = merge_summaries(warehouse.summaries.read(), SIGNAL_CLOSES)
    active_spans = TickerSpans(ticker_summaries.filter(F.col("last_date") == day))
    recent = current_bars(active_spans.read(warehouse.prices)).join(
        active_spans.rows, "ticker"
    )
    return trading_signals(
        recent.filter(F.col("trade_date") >= F.col("since")), day, peak="peak"
    )
