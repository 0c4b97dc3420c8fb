"""Dry runs of the jobs that write to the price table, each against a scratch copy of it."""

from __future__ import annotations

import threading
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators import merge, models
from barhouse.plans import builds, evening, loads, refresh, reports, retractions, upkeep
from barhouse.plans.warehouse import Warehouse
from barhouse.queries.common import (
    inputs_with_csv_watchlist,
    read_bars,
    scratch_warehouse,
    warehouse_with,
)
from barhouse.queries.indicators import REPORT_MONTHS
from barhouse.schemas import BAR_KEY
from barhouse.sources.inputs import Inputs
from barhouse.sources.partitions import Grain
from barhouse.sources.scratch import stage

# The control total column of each published table, in addition to close, in publish order.
_CHECKED_COLUMNS = ("volume", "volume", "ma_50", "return_20d")

# A catalog name points to one warehouse at a time, so dry runs that publish must run serially.
_publish_lock = threading.Lock()


def _warehouse_with_models(inputs: Inputs) -> Warehouse:
    warehouse = warehouse_with(inputs.prices)
    builds.build_models(warehouse)
    return warehouse


def _load_next_run(warehouse: Warehouse, inputs: Inputs) -> None:
    run_id = loads.next_daily_run(inputs.prices, inputs.load_runs)
    if run_id is not None:
        loads.daily_load(warehouse, inputs, run_id)


def _warehouse_after_next_load(spark: SparkSession, data_dir: str) -> Warehouse:
    inputs = inputs_with_csv_watchlist(spark, data_dir)
    warehouse = warehouse_with(inputs.prices)
    _load_next_run(warehouse, inputs)
    return warehouse


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next daily load for the watchlist and return the price table."""
    return _warehouse_after_next_load(spark, data_dir).prices.read()


def backfill_date(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2026, 6, 22),
    loaded_at: datetime = datetime(2026, 8, 1, 12, tzinfo=UTC),
    grain: Grain = "day",
) -> DataFrame:
    """Backfill one missed date for the watchlist and return the price table."""
    inputs = inputs_with_csv_watchlist(spark, data_dir)
    warehouse = warehouse_with(inputs.prices, grain)
    loads.backfill_date(warehouse, inputs, day, loaded_at)
    return warehouse.prices.read()


def catch_up_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all pending scheduled, manual and backfill runs and return the price table."""
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse_with(inputs.prices)
    loads.catch_up(warehouse, inputs)
    return warehouse.prices.read()


def purge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price table deduplicated to the latest row per ticker and date."""
    warehouse = warehouse_with(Inputs(spark, data_dir).prices)
    upkeep.purge_duplicates(warehouse)
    return warehouse.prices.read()


def upsert_prices(
    spark: SparkSession, data_dir: str, grain: Grain = "day"
) -> DataFrame:
    """Upsert the full vendor feed and return the current bars with their merge actions."""
    warehouse = warehouse_with(read_bars(spark, data_dir), grain)
    merged = upkeep.upsert_prices(warehouse, Inputs(spark, data_dir).vendor_bars)
    return merge.with_actions(warehouse.prices.read(), merged, BAR_KEY)


def backfill_missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in the stored history from the feed and return each gap with its outcome."""
    inputs = Inputs(spark, data_dir)
    return upkeep.fill_gaps(
        warehouse_with(inputs.prices), inputs.vendor_bars, inputs.holidays
    )


def restate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bars after restating them with the vendor's adjusted history."""
    warehouse = warehouse_with(read_bars(spark, data_dir))
    upkeep.restate_history(warehouse, Inputs(spark, data_dir).vendor_frames)
    return warehouse.prices.read()


def close_to_screener(
    spark: SparkSession, data_dir: str, today: date = date(2026, 7, 1)
) -> DataFrame:
    """Run the next end-of-day job and return the screener with the number of failed checks."""
    inputs = Inputs(spark, data_dir)
    warehouse = _warehouse_with_models(inputs)
    run_id = loads.next_daily_run(inputs.prices, inputs.load_runs)
    return evening.run_evening(warehouse, inputs, run_id, today)


def load_to_reports(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2026, 6, 30),
    day: date = date(2026, 2, 19),
) -> DataFrame:
    """Run the next daily load, publish all price reports and return their control totals."""
    warehouse = _warehouse_after_next_load(spark, data_dir)
    reports.publish_reports(warehouse, reports.ReportDates(today, day, REPORT_MONTHS))
    return reports.control_totals(warehouse)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watchlist symbols per run that were skipped, rejected, lost or stored as downloaded."""
    inputs = Inputs(spark, data_dir)
    return loads.reconcile_loads(scratch_warehouse(spark), inputs, inputs.prices)


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of the four published catalog tables before and after the next load."""
    inputs = inputs_with_csv_watchlist(spark, data_dir)
    warehouse = _warehouse_with_models(inputs)

    def snapshot_totals(stage_label: str) -> DataFrame:
        totals = (
            models.daily_totals(spark.table(table_name), value_col).select(
                F.lit(stage_label).alias("stage"),
                F.lit(table_name).alias("table_name"),
                "*",
            )
            for table_name, value_col in zip(table_names, _CHECKED_COLUMNS, strict=True)
        )
        return stage(reduce(DataFrame.union, totals))

    with _publish_lock:
        table_names = warehouse.publish()
        totals_before = snapshot_totals("before")
        _load_next_run(warehouse, inputs)
        refresh.refresh_models(warehouse)
        return totals_before.union(snapshot_totals("after"))


def retract_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete bars on non-trading days and report the effect on each bar, its metrics and rank."""
    inputs = Inputs(spark, data_dir)
    warehouse = _warehouse_with_models(inputs)
    ranks = models.snapshot_ranks(warehouse.fact.read(), warehouse.mart.read())
    ranks_before = warehouse.fact.partitions.stage(ranks)
    retractions.retract_closed_days(warehouse, inputs.holidays)
    tables = warehouse.prices, warehouse.fact, warehouse.metrics, warehouse.mart
    return models.retraction_report(ranks_before, *(table.read() for table in tables))
