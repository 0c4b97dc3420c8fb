"""Full builds that create or overwrite derived tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from barhouse.operators import models, tails
from barhouse.operators.dedupe import current_bars
from barhouse.operators.ranking import needs_range_partitioning
from barhouse.operators.revisions import price_revision_history
from barhouse.operators.splits import split_adjusted_prices
from barhouse.plans.warehouse import Warehouse, frees_scratch
from barhouse.schemas import LOOKBACK_BAR, FEATURES
from barhouse.sources.backlog import ChangeLog
from barhouse.sources.buckets import stage_by_ticker
from barhouse.sources.scratch import stage


def build_fact(warehouse: Warehouse, prices: DataFrame) -> None:
    """Overwrite the fact table with one row per row of ``prices``."""
    warehouse.fact.replace(models.fact_stock_daily(prices))


def fact_histories(warehouse: Warehouse) -> DataFrame:
    """Read the fact columns the models need, distributed by ticker to avoid per-model shuffles."""
    bars = warehouse.fact.read().select("ticker", *LOOKBACK_BAR.names)
    return bars if warehouse.buckets.count() else stage_by_ticker(bars)


def build_metrics(warehouse: Warehouse, fact: DataFrame) -> None:
    """Rebuild the metrics table from ``fact``, which must match the fact table if one exists."""
    warehouse.metrics.replace(models.stock_daily_metrics(fact))
    _mark_current(warehouse, warehouse.metrics_backlog, fact)


@frees_scratch
def build_mart(warehouse: Warehouse, fact: DataFrame) -> None:
    """Rebuild the feature mart from ``fact``, which must match the fact table if one exists.

    With a fact table, rows that are ranked but filtered out are also stored for later refreshes.
    """
    warehouse.mart_backlog.note_everything()
    num_buckets = warehouse.settle_buckets(fact)
    if num_buckets and warehouse.fact.is_new():
        fact = warehouse.mart.partitions.stage(
            fact.select("ticker", *LOOKBACK_BAR.names)
        )
    features = models.with_features(fact).select(*FEATURES.names)
    if not warehouse.fact.is_new():
        features = features if num_buckets else stage(features)
        warehouse.unlisted_features.replace(
            features.filter(~models.in_mart(warehouse.strict_mart))
        )
    mart = models.rank_and_filter_mart(features, warehouse.strict_mart, num_buckets)
    warehouse.mart.replace(
        mart, in_date_order=not num_buckets and needs_range_partitioning(features)
    )
    _mark_current(warehouse, warehouse.mart_backlog, fact)


def build_tails(warehouse: Warehouse, fact: DataFrame) -> None:
    """Store each ticker's most recent bars in ``fact`` as state for incremental refreshes."""
    warehouse.tails.replace(tails.tails_of(fact))


def _mark_current(warehouse: Warehouse, backlog: ChangeLog, fact: DataFrame) -> None:
    """Clear a model's backlog, first rebuilding the tails if they may be stale.

    No model may be newer than the tails. If any model is already up to date, so are the tails.
    """
    backlogs = warehouse.metrics_backlog, warehouse.mart_backlog
    tails_are_current = warehouse.tails.exists() and any(
        map(ChangeLog.is_caught_up, backlogs)
    )
    if not (tails_are_current or warehouse.fact.is_new()):
        build_tails(warehouse, fact)
    backlog.clear()


@frees_scratch
def build_models(warehouse: Warehouse) -> None:
    """Build the fact table from the current bars of the price table, then metrics and mart."""
    prices = warehouse.prices.read()
    build_fact(warehouse, current_bars(prices, warehouse.settle_buckets(prices)))
    warehouse.fact_backlog.clear()
    histories = fact_histories(warehouse)
    build_metrics(warehouse, histories)
    build_mart(warehouse, histories)


@frees_scratch
def build_revisions(warehouse: Warehouse, prices: DataFrame) -> None:
    """Rebuild the revision history with every version of each bar in ``prices``."""
    warehouse.revisions.replace(price_revision_history(prices))


def build_adjusted_prices(
    warehouse: Warehouse, prices: DataFrame, notices: DataFrame, today: date
) -> None:
    """Store the current bars of ``prices``, split-adjusted as of ``today``."""
    warehouse.adjusted_prices.replace(
        split_adjusted_prices(current_bars(prices), notices, today)
    )
