"""Daily bar ingestion for the watchlist: a single run, a one-day backfill, or all pending runs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions import validity
from barhouse.operators import feed, merge, reconcile
from barhouse.operators.calendar import last_completed_session
from barhouse.operators.dedupe import current_bars, keep_last
from barhouse.operators.skew import salted_join
from barhouse.operators.watchlists import only_watched, distinct_symbols
from barhouse.plans.warehouse import Warehouse, frees_scratch
from barhouse.schemas import BAR_KEY, LOAD_CHECKPOINT
from barhouse.sources import files
from barhouse.sources.inputs import Inputs
from barhouse.sources.scratch import stage, stage_and_observe

logger = logging.getLogger(__name__)

# Sentinel run id for reporting the skipped tickers of a backfill with no associated run.
NO_RUN = -1


class _Load(NamedTuple):
    run_id: int
    run_ts: datetime
    trade_date: date


def _last_load_timestamp(prices: DataFrame) -> DataFrame:
    return prices.agg(F.max("run_ts").alias("run_ts"))


def _runs_after(runs: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return runs started after the earliest watermark, or all runs if any watermark is null."""
    min_watermark = watermarks.agg(
        F.when(F.every(F.isnotnull("run_ts")), F.min("run_ts"))
    ).scalar()
    return runs.filter(F.coalesce(F.col("run_ts") > min_watermark, F.lit(True)))


def next_daily_run(prices: DataFrame, runs: DataFrame) -> int | None:
    """Return the id of the first non-backfill run after the latest stored ``run_ts``, if any."""
    pending = _runs_after(runs, _last_load_timestamp(prices)).filter(
        F.isnull("backfill_date")
    )
    run = pending.orderBy("run_ts", "run_id").select("run_id").first()
    return None if run is None else run["run_id"]


@frees_scratch
def daily_load(warehouse: Warehouse, inputs: Inputs, run_id: int) -> None:
    """Load the bars that one run downloaded for its trading session. The load is idempotent."""
    run = inputs.load_runs.filter(F.col("run_id") == run_id)
    planned_runs = _with_target_dates(run, inputs.holidays).toArrow().to_pylist()
    if not planned_runs:
        raise ValueError(f"There is no load run with id {run_id}.")
    day = planned_runs[0]["trade_date"]
    loaded_at = planned_runs[0]["run_ts"]
    if day is None:
        logger.info("Run %d has no session to load.", run_id)
        return
    downloads = inputs.vendor_bars.filter(
        (F.col("run_id") == run_id) & (F.col("trade_date") == day)
    )
    responses = _latest_responses(downloads, ["ticker"], ["bar_id"])
    _load_day(warehouse, responses, inputs.watchlist, _Load(run_id, loaded_at, day))


@frees_scratch
def catch_up(warehouse: Warehouse, inputs: Inputs) -> None:
    """Load all runs that started after the latest stored ``run_ts`` in a single merge.

    The result is the same as loading the runs sequentially. The starting watermark is checkpointed
    first, because a merge interrupted between partitions has already advanced the table's maximum.
    """
    spark = warehouse.spark
    checkpoint_path = warehouse.catch_up_progress
    _last_load_timestamp(warehouse.prices.read()).write.mode("append").parquet(
        checkpoint_path
    )
    watermarks = files.read_or_empty(spark, checkpoint_path, LOAD_CHECKPOINT)
    _load_runs(warehouse, inputs, _runs_after(inputs.load_runs, watermarks))
    files.write_empty(spark, checkpoint_path, LOAD_CHECKPOINT)


@frees_scratch
def backfill_date(
    warehouse: Warehouse, inputs: Inputs, day: date, loaded_at: datetime
) -> None:
    """Load each watchlist ticker's latest download for ``day``, even if it is not a trading day."""
    downloads = inputs.vendor_bars.filter(F.col("trade_date") == day)
    responses = _latest_responses(downloads, ["ticker"], feed.DOWNLOAD_ORDER)
    _load_day(warehouse, responses, inputs.watchlist, _Load(NO_RUN, loaded_at, day))


def reconcile_loads(
    warehouse: Warehouse, inputs: Inputs, prices: DataFrame
) -> DataFrame:
    """Count the load outcomes of watchlist symbols per run, and store exceptions for review.

    ``load_exceptions`` is overwritten with the bars that are missing from ``prices``, or that
    differ without being superseded by a later load. Runs with no downloads are omitted.
    """
    bars = inputs.vendor_bars
    watchlist = inputs.watchlist
    runs = inputs.load_runs.join(
        bars.select("run_id").distinct(), "run_id", "left_semi"
    )
    planned_runs = stage(_with_target_dates(runs, inputs.holidays))
    responses = _latest_responses_per_run(bars, watchlist).filter("has_values")
    session_bars = salted_join(responses, planned_runs, ["run_id", "trade_date"])
    outcomes = stage(
        reconcile.classify_load_outcomes(session_bars, current_bars(prices))
    )
    warehouse.load_exceptions.replace(
        outcomes.filter(F.col("outcome").isin(*reconcile.EXCEPTION_OUTCOMES))
    )
    return reconcile.outcomes_per_run(outcomes, planned_runs, watchlist)


def _with_target_dates(runs: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return each run with its target ``trade_date``, which is null if there is none."""
    target_date = F.coalesce("backfill_date", "target_date").alias("trade_date")
    return last_completed_session(runs, holidays).select(
        "run_id", "run_ts", target_date
    )


def _load_runs(warehouse: Warehouse, inputs: Inputs, runs: DataFrame) -> None:
    dated_runs = _with_target_dates(runs, inputs.holidays).filter(
        F.isnotnull("trade_date")
    )
    planned_runs, id_range = stage_and_observe(
        dated_runs, first=F.min("run_id"), last=F.max("run_id")
    )
    if id_range["first"] is None:
        logger.info("No run has a session to load.")
        return
    # The range predicate is pushed down to the Parquet scan, which skips the files of other runs.
    downloads = inputs.vendor_bars.filter(
        F.col("run_id").between(id_range["first"], id_range["last"])
    )
    watchlist = inputs.watchlist
    responses = _latest_responses_per_run(downloads, watchlist)
    responses = stage(salted_join(responses, planned_runs, ["run_id", "trade_date"]))

    skipped = feed.skipped_tickers(responses, watchlist, planned_runs.select("run_id"))
    _report_skipped(
        warehouse, salted_join(skipped, planned_runs, ["run_id"]), planned_runs
    )
    _quarantine_rejected_bars(warehouse, responses)
    accepted = feed.normalize_bars(
        responses.filter(validity.is_complete()), F.col("run_ts"), "run_id"
    )
    warehouse.prices.upsert(keep_last(accepted, BAR_KEY, ["run_ts", "run_id"]))


def _load_day(
    warehouse: Warehouse, responses: DataFrame, watchlist: DataFrame, load: _Load
) -> None:
    """Write one day's skipped tickers, rejected bars and prices.

    Prices are written last, because updating them marks the load as complete. All three outputs
    come from one staged table with a row per watchlist symbol.
    """
    responses, observed = stage_and_observe(
        distinct_symbols(watchlist).join(responses, "ticker", "left"),
        rejected=F.count_if(F.col("has_values") & ~validity.is_complete()),
    )
    metadata_cols = [F.lit(value).alias(name) for name, value in load._asdict().items()]
    reason = F.when(F.isnull("has_values"), feed.NO_DATA).when(
        ~F.col("has_values"), validity.EMPTY
    )
    skipped = responses.select(*metadata_cols, "ticker", reason.alias("reason")).filter(
        F.isnotnull("reason")
    )
    _report_skipped(
        warehouse,
        skipped,
        warehouse.spark.range(1, numPartitions=1).select(*metadata_cols),
    )
    if observed["rejected"]:
        _quarantine_rejected_bars(warehouse, responses)
    accepted = responses.filter(validity.is_complete())
    warehouse.prices.upsert(feed.normalize_bars(accepted, F.lit(load.run_ts)))


def _latest_responses(
    downloads: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest non-empty bar per key, or an empty one if the vendor sent nothing else."""
    flagged = downloads.withColumn("has_values", ~validity.is_empty())
    return keep_last(flagged, key, ["has_values", *order])


def _latest_responses_per_run(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the latest vendor response per run, watchlist ticker and date."""
    return only_watched(
        _latest_responses(bars, ["run_id", *BAR_KEY], ["bar_id"]), watchlist
    )


def _quarantine_rejected_bars(warehouse: Warehouse, responses: DataFrame) -> None:
    warehouse.rejected_bars.insert_missing(
        feed.rejected_bars(responses.filter("has_values"))
    )


def _report_skipped(warehouse: Warehouse, skipped: DataFrame, loads: DataFrame) -> None:
    """Upsert the skipped tickers, and delete those that are no longer skipped after a rerun."""
    table = warehouse.skipped_tickers
    existing = salted_join(table.read_near(loads), loads, loads.columns, "left_semi")
    table.apply(merge.compute_changes(existing, skipped.to(table.schema), table.key))
