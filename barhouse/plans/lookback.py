"""Refreshes over a fixed calendar-day lookback window, and audits of the resulting drift.

They need no backlog and read only recent partitions, but they are not exact: rolling windows
restart at the lookback boundary, and older bars are never read. Prefer
:mod:`barhouse.plans.refresh` unless you must match existing tables maintained this way.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators import merge, models, quality
from barhouse.plans.refresh import refresh_fact
from barhouse.plans.warehouse import Warehouse, frees_scratch
from barhouse.schemas import BAR_KEY
from barhouse.sources.table import Table

METRICS_LOOKBACK_DAYS = 50


@dataclass(frozen=True)
class MartLookback:
    """Mart refresh settings: lookback days, whether to bootstrap an empty mart, and strict mode."""

    days: int
    bootstrap: bool
    strict: bool


CHAINED_LOOKBACK = MartLookback(days=120, bootstrap=True, strict=True)
STANDALONE_LOOKBACK = MartLookback(days=60, bootstrap=False, strict=False)


def lookback_slice(
    source: Table, target: Table, days: int, bootstrap: bool = True
) -> DataFrame:
    """Read the source rows starting ``days`` before the target's latest date.

    If the target is empty, return all rows when ``bootstrap`` is set, and no rows otherwise.
    """
    high_watermark = target.latest()
    if high_watermark is not None:
        return source.read(since=high_watermark - timedelta(days=days))
    return source.read() if bootstrap else source.read().limit(0)


@frees_scratch
def refresh_metrics(warehouse: Warehouse, days: int = METRICS_LOOKBACK_DAYS) -> None:
    """Recompute and upsert the metrics for the lookback window, ignoring all earlier bars."""
    recent_bars = lookback_slice(warehouse.fact, warehouse.metrics, days)
    warehouse.metrics_backlog.note_everything()
    warehouse.metrics.upsert(models.stock_daily_metrics(recent_bars))


@frees_scratch
def refresh_mart(
    warehouse: Warehouse, lookback: MartLookback = CHAINED_LOOKBACK
) -> None:
    """Upsert mart rows for the lookback window, preserving ``prev_close`` on existing rows."""
    mart = warehouse.mart
    recent_bars = lookback_slice(
        warehouse.fact, mart, lookback.days, lookback.bootstrap
    )
    existing = lookback_slice(mart, mart, lookback.days)
    is_update = F.col("action") == merge.UPDATE
    prev_close = F.when(is_update, F.col("old.prev_close")).otherwise(
        F.col("prev_close")
    )
    recomputed = models.mart_stock_features(
        recent_bars, lookback.strict, warehouse.buckets.count()
    )
    changes = merge.changed_rows(existing, recomputed, BAR_KEY).withColumn(
        "prev_close", prev_close
    )
    warehouse.mart_backlog.note_everything()
    mart.apply(changes.drop("old"))


def refresh_models(warehouse: Warehouse, prices: DataFrame | None = None) -> None:
    """Insert new keys into the fact table, then refresh metrics and mart over their lookbacks."""
    refresh_fact(warehouse, prices)
    refresh_metrics(warehouse)
    refresh_mart(warehouse)


def audit_metrics(warehouse: Warehouse) -> DataFrame:
    """Count mismatches per date between the stored metrics and a full rebuild."""
    mismatch_counters = {
        "daily_return": "wrong_returns",
        **{f"ma_{span}": f"wrong_ma_{span}" for span in models.AVERAGE_SPANS},
    }
    expected = models.stock_daily_metrics(warehouse.fact.read())
    return quality.drift_audit(warehouse.metrics.read(), expected, mismatch_counters)


def audit_mart(warehouse: Warehouse) -> DataFrame:
    """Count screener column mismatches per date between the stored mart and a full rebuild."""
    mismatch_counters = {
        "prev_close": "wrong_prev_closes",
        "return_20d": "wrong_momentum",
        "vol_20d": "wrong_volatility",
        "is_breakout_candidate": "wrong_breakouts",
        "momentum_rank": "wrong_ranks",
    }
    num_buckets = warehouse.buckets.count()
    expected = models.mart_stock_features(
        warehouse.fact.read(), warehouse.strict_mart, num_buckets
    )
    return quality.drift_audit(warehouse.mart.read(), expected, mismatch_counters)
