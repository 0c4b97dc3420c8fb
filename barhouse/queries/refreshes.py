"""Dry runs of the incremental refreshes.

The price table records each row's load time, so the warehouse can be rebuilt as of a past
timestamp, ``last_refresh``. Each query rebuilds that state and then processes the later loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators import models
from barhouse.operators.dedupe import current_bars, loaded_before
from barhouse.plans import builds, lookback, refresh, signals
from barhouse.plans.warehouse import Warehouse
from barhouse.queries.common import scratch_warehouse, warehouse_with
from barhouse.sources.inputs import Inputs

LAST_REFRESH = datetime(2026, 6, 1, tzinfo=UTC)
EARLIER_REFRESHES = (LAST_REFRESH, datetime(2026, 6, 16, tzinfo=UTC))


def _warehouse_with_fact_as_of(prices: DataFrame, instant: datetime) -> Warehouse:
    warehouse = scratch_warehouse(prices.sparkSession)
    prices_as_of = loaded_before(prices, instant)
    builds.build_fact(
        warehouse, current_bars(prices_as_of, warehouse.settle_buckets(prices_as_of))
    )
    return warehouse


def _warehouse_with_stale_metrics(
    spark: SparkSession, data_dir: str, last_refresh: datetime
) -> Warehouse:
    prices = Inputs(spark, data_dir).prices
    warehouse = _warehouse_with_fact_as_of(prices, last_refresh)
    builds.build_metrics(warehouse, warehouse.fact.read())
    refresh.refresh_fact(warehouse, prices)
    return warehouse


def _warehouse_with_stale_mart(
    spark: SparkSession, data_dir: str, last_refresh: datetime
) -> Warehouse:
    prices = Inputs(spark, data_dir).prices
    warehouse = _warehouse_with_fact_as_of(prices, last_refresh)
    builds.build_mart(warehouse, warehouse.fact.read())
    refresh.refresh_fact(warehouse, prices)
    return warehouse


def incremental_fact(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Return the fact table after inserting new keys. Corrections to stored bars are ignored."""
    prices = Inputs(spark, data_dir).prices
    warehouse = _warehouse_with_fact_as_of(prices, last_refresh)
    refresh.refresh_fact(warehouse, prices)
    return warehouse.fact.read()


def incremental_metrics(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Return the metrics table after an exact incremental refresh, which matches a full rebuild."""
    warehouse = _warehouse_with_stale_metrics(spark, data_dir, last_refresh)
    refresh.refresh_metrics(warehouse)
    return warehouse.metrics.read()


def incremental_features(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Return the mart after an exact incremental refresh, which matches a full rebuild."""
    warehouse = _warehouse_with_stale_mart(spark, data_dir, last_refresh)
    refresh.refresh_mart(warehouse)
    return warehouse.mart.read()


def lookback_slice(
    spark: SparkSession,
    data_dir: str,
    last_refresh: datetime = LAST_REFRESH,
    days: int = lookback.METRICS_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the fact rows that a lookback refresh of the metrics would read."""
    warehouse = _warehouse_with_stale_metrics(spark, data_dir, last_refresh)
    return lookback.lookback_slice(warehouse.fact, warehouse.metrics, days)


def incremental_metrics_lookback(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Return the metrics after recomputing 50 calendar days. Windows restart at the cutoff."""
    warehouse = _warehouse_with_stale_metrics(spark, data_dir, last_refresh)
    lookback.refresh_metrics(warehouse)
    return warehouse.metrics.read()


def incremental_features_lookback(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Return the mart after recomputing 120 calendar days."""
    warehouse = _warehouse_with_stale_mart(spark, data_dir, last_refresh)
    lookback.refresh_mart(warehouse, lookback.CHAINED_LOOKBACK)
    return warehouse.mart.read()


def incremental_features_standalone(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Return the mart after recomputing 60 calendar days, too few to warm up the first new dates."""
    warehouse = _warehouse_with_stale_mart(spark, data_dir, last_refresh)
    lookback.refresh_mart(warehouse, lookback.STANDALONE_LOOKBACK)
    return warehouse.mart.read()


def metrics_drift_audit(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Report missing or incorrect metrics rows per date after a lookback refresh."""
    warehouse = _warehouse_with_stale_metrics(spark, data_dir, last_refresh)
    lookback.refresh_metrics(warehouse)
    return lookback.audit_metrics(warehouse)


def features_drift_audit(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Report missing or incorrect mart rows per date after a 120-day lookback refresh."""
    warehouse = _warehouse_with_stale_mart(spark, data_dir, last_refresh)
    lookback.refresh_mart(warehouse, lookback.CHAINED_LOOKBACK)
    return lookback.audit_mart(warehouse)


def refresh_models(
    spark: SparkSession,
    data_dir: str,
    earlier_refreshes: Sequence[datetime] = EARLIER_REFRESHES,
) -> DataFrame:
    """Compare fact, metrics and strict mart after successive refreshes of a new warehouse."""
    prices = Inputs(spark, data_dir).prices
    warehouse = scratch_warehouse(spark, strict_mart=True)
    for refresh_ts in earlier_refreshes:
        refresh.refresh_models(warehouse, loaded_before(prices, refresh_ts))
    refresh.refresh_models(warehouse, prices)
    return models.model_overview(
        warehouse.fact.read(), warehouse.metrics.read(), warehouse.mart.read()
    )


def refresh_models_lookback(
    spark: SparkSession,
    data_dir: str,
    earlier_refreshes: Sequence[datetime] = EARLIER_REFRESHES,
) -> DataFrame:
    """Compare fact, metrics and mart after successive lookback refreshes of a new warehouse."""
    prices = Inputs(spark, data_dir).prices
    warehouse = scratch_warehouse(spark)
    for refresh_ts in earlier_refreshes:
        lookback.refresh_models(warehouse, loaded_before(prices, refresh_ts))
    lookback.refresh_models(warehouse, prices)
    return models.model_coverage(
        warehouse.fact.read(), warehouse.metrics.read(), warehouse.mart.read()
    )


def propagate_corrections(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Propagate new and corrected bars through all three models and report the effect of each."""
    prices = Inputs(spark, data_dir).prices
    warehouse = _warehouse_with_fact_as_of(prices, last_refresh)
    builds.build_metrics(warehouse, warehouse.fact.read())
    builds.build_mart(warehouse, warehouse.fact.read())
    changes = refresh.refresh_models(warehouse, prices, corrections=True)
    return models.change_report(
        changes, warehouse.metrics.read(), warehouse.mart.read()
    )


def incremental_signals(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Refresh the monthly summaries with all later loads and return the latest trading signals."""
    prices = Inputs(spark, data_dir).prices
    warehouse = warehouse_with(loaded_before(prices, last_refresh))
    signals.refresh_summaries(warehouse)
    warehouse.prices.upsert(
        current_bars(prices.filter(F.col("run_ts") >= last_refresh))
    )
    signals.refresh_summaries(warehouse)
    return signals.latest_signals(warehouse)
