"""Incremental refreshes that produce the same result as a full rebuild.

Each model's backlog records which bars were inserted, updated or deleted. Only the affected
tickers are recomputed, starting from the lookback state saved by the previous refresh.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators import merge, models
from barhouse.operators.dedupe import current_bars
from barhouse.operators.ranking import needs_range_partitioning
from barhouse.operators.sizing import fits_broadcast
from barhouse.operators.unions import union_by_ticker
from barhouse.plans import builds
from barhouse.plans.stale import ChangedHistories, TickerSpans
from barhouse.plans.warehouse import Warehouse, frees_scratch
from barhouse.schemas import BAR_KEY, FEATURES, METRICS
from barhouse.sources.backlog import ChangeLog
from barhouse.sources.table import Table


class _Model(NamedTuple):
    tables: Sequence[Table]
    backlog: ChangeLog
    build: Callable[[Warehouse, DataFrame], None]
    merge: Callable[[Warehouse, ChangedHistories], None]


def refresh_models(
    warehouse: Warehouse, prices: DataFrame | None = None, corrections: bool = False
) -> DataFrame:
    """Refresh fact, metrics and mart in that order, and return the changes to the fact table."""
    changes = refresh_fact(warehouse, prices, corrections)
    refresh_metrics_and_mart(warehouse)
    return changes


def refresh_fact(
    warehouse: Warehouse, prices: DataFrame | None = None, corrections: bool = False
) -> DataFrame:
    """Insert the latest price row for each key missing from the fact table, regardless of date.

    ``prices`` defaults to the changed part of the warehouse's price table. Existing bars are
    updated only if ``corrections`` is set. Returns the rows written, with their ``action``
    and, for corrections, the ``old`` values.
    """
    fact = warehouse.fact
    # Corrections have their own backlog so that insert-only refreshes do not consume them.
    backlog = warehouse.corrections_backlog if corrections else warehouse.fact_backlog

    def merge_into_fact(source: DataFrame, existing: DataFrame) -> DataFrame:
        detect_changes = merge.changed_rows if corrections else merge.new_rows
        bars = current_bars(source, warehouse.settle_buckets(source))
        return fact.apply(
            detect_changes(existing, models.fact_stock_daily(bars), BAR_KEY)
        )

    if prices is not None:
        existing = fact.read_near(prices)
        if not (corrections or fact.is_new() or fits_broadcast(prices)):
            prices = merge.drop_fully_loaded_dates(existing, prices)
        return merge_into_fact(prices, existing)
    if backlog.covers_everything() or fact.is_empty():
        changes = merge_into_fact(warehouse.prices.read(), fact.read())
    elif backlog.is_empty():
        return merge_into_fact(warehouse.prices.read_dates([]), fact.read_dates([]))
    else:
        changed_spans = TickerSpans.of_changes(backlog.entries())
        changes = merge_into_fact(
            changed_spans.read(warehouse.prices), changed_spans.read(fact)
        )
    backlog.clear()
    if corrections:
        warehouse.fact_backlog.clear()
    return changes


def refresh_metrics(warehouse: Warehouse) -> None:
    """Incrementally refresh the metrics affected by new, late, corrected and deleted bars."""
    _refresh_incrementally(warehouse, _metrics_model(warehouse))


def refresh_mart(warehouse: Warehouse) -> None:
    """Merge the features affected by changed bars, and re-rank only the dates that changed.

    Unaffected rows reuse their stored features, so only their rank can change. Partitions with
    no changed dates are not rewritten, regardless of how old the change is.
    """
    _refresh_incrementally(warehouse, _mart_model(warehouse))


def refresh_metrics_and_mart(warehouse: Warehouse) -> None:
    """Refresh both models from a single read of the changed histories."""
    _refresh_incrementally(warehouse, _metrics_model(warehouse), _mart_model(warehouse))


def _metrics_model(warehouse: Warehouse) -> _Model:
    tables = [warehouse.metrics]
    return _Model(
        tables, warehouse.metrics_backlog, builds.build_metrics, merge_metrics
    )


def _mart_model(warehouse: Warehouse) -> _Model:
    tables = [warehouse.mart, warehouse.unlisted_features]
    return _Model(tables, warehouse.mart_backlog, builds.build_mart, merge_mart)


@frees_scratch
def _refresh_incrementally(warehouse: Warehouse, *wanted: _Model) -> None:
    """Merge each model's pending changes, or rebuild the model if it needs a full refresh.

    The lookback state is saved before any backlog is cleared, so it never lags behind a model.
    """
    stale_models = []
    get_histories = cache(builds.fact_histories)
    for model in wanted:
        if model.backlog.covers_everything() or any(
            table.is_empty() for table in model.tables
        ):
            model.build(warehouse, get_histories(warehouse))
        elif not model.backlog.is_empty():
            stale_models.append(model)
    if not stale_models:
        return

    if not warehouse.tails.exists():
        builds.build_tails(warehouse, warehouse.fact.read())
    changes = reduce(
        DataFrame.union, (model.backlog.entries() for model in stale_models)
    )
    changed = ChangedHistories(warehouse, changes)
    for model in stale_models:
        model.merge(warehouse, changed)
    changed.carry_forward()
    for model in stale_models:
        model.backlog.clear()


def merge_metrics(warehouse: Warehouse, changed: ChangedHistories) -> None:
    """Upsert recomputed metrics that are new or changed, and remove the rows of deleted bars."""
    recomputed = (
        models.with_metrics(changed.bars).filter("is_reached").select(*METRICS.names)
    )
    existing = changed.stored_in(warehouse.metrics)
    orphaned = existing.join(changed.deleted, [*BAR_KEY], "left_semi")
    upserts = merge.changed_rows(existing, recomputed, BAR_KEY).drop("old")
    deletes = orphaned.withColumn("action", F.lit(merge.DELETE))
    warehouse.metrics.apply(union_by_ticker(upserts, deletes))


def merge_mart(warehouse: Warehouse, changed: ChangedHistories) -> None:
    """Re-rank the changed dates, including unlisted rows (ranked but filtered out of the mart).

    Unlisted rows are written last. Until then they differ from the recomputed rows, so a retry
    after an interruption detects the dates again even if only ranks changed in the mart.
    """
    tables = mart, unlisted = warehouse.mart, warehouse.unlisted_features
    affected = models.with_features_or_nulls(changed.bars).filter("is_reached")
    affected = union_by_ticker(affected, changed.deleted)
    recomputed = mart.partitions.stage(affected.select(*FEATURES.names))
    existing_dfs = (
        changed.stored_in(table).select(*FEATURES.names) for table in tables
    )
    days = _find_changed_dates(recomputed, union_by_ticker(*existing_dfs))
    if not days:
        return

    recomputed = recomputed.filter(mart.is_on(days))
    upserts = recomputed.filter(F.isnotnull("prev_close"))
    unchanged_mart, unchanged_unlisted = (
        table.read_dates(days)
        .select(*FEATURES.names)
        .join(recomputed, [*BAR_KEY], "left_anti")
        for table in tables
    )
    features = union_by_ticker(unchanged_mart, unchanged_unlisted, upserts)
    num_buckets = warehouse.buckets.count()
    ranked = models.rank_and_filter_mart(features, warehouse.strict_mart, num_buckets)
    mart.replace_dates(
        days,
        ranked,
        in_date_order=not num_buckets and needs_range_partitioning(features),
    )
    unlisted_upserts = upserts.filter(~models.in_mart(warehouse.strict_mart))
    unlisted.replace_dates(days, union_by_ticker(unchanged_unlisted, unlisted_upserts))


def _find_changed_dates(recomputed: DataFrame, existing: DataFrame) -> list[date]:
    """Return the dates with an inserted, updated or deleted feature row."""
    has_or_had_features = F.isnotnull("prev_close") | (F.col("action") == merge.UPDATE)
    changes = merge.changed_rows(existing, recomputed, BAR_KEY).filter(
        has_or_had_features
    )
    return changes.agg(F.collect_set("trade_date")).first()[0]
