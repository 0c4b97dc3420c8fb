"""Queries on the vendor feed, the watchlist and the trading calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions import validity
from barhouse.operators import calendar, feed, watchlists
from barhouse.plans import upkeep
from barhouse.queries.common import inputs_with_csv_watchlist, scratch_warehouse
from barhouse.schemas import BAR_KEY
from barhouse.sources.inputs import Inputs


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols in the watchlist CSV files, with their occurrence counts."""
    return watchlists.symbol_counts(
        inputs_with_csv_watchlist(spark, data_dir).watchlist
    )


def trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading sessions within the date range of the stored prices."""
    inputs = Inputs(spark, data_dir)
    return calendar.sessions_in_price_range(inputs.prices, inputs.holidays)


def last_completed_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last completed trading session as of the start of each load run."""
    inputs = Inputs(spark, data_dir)
    runs = inputs.load_runs.select("run_id", "run_ts")
    return calendar.last_completed_session(runs, inputs.holidays)


def scan_bars(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 6, 1),
    end: date = date(2026, 7, 1),
) -> DataFrame:
    """Return non-empty vendor bars for watchlist symbols in the date range ``[start, end)``."""
    inputs = Inputs(spark, data_dir)
    return feed.scan_bars(inputs.vendor_bars, inputs.watchlist, start, end)


def drop_empty_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty bars from the vendor feed and replace NaN with null."""
    return feed.drop_empty_bars(Inputs(spark, data_dir).vendor_bars)


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast valid vendor bars to the price table's schema, timestamped with their download time."""
    valid_bars = Inputs(spark, data_dir).vendor_bars.filter(validity.is_storable())
    return feed.normalize_bars(valid_bars, F.col("fetched_at"), "bar_id").distinct()


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's most recent non-empty vendor bar."""
    return feed.latest_bar(Inputs(spark, data_dir).vendor_bars)


def dedupe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each run's downloads to one price row per ticker and date."""
    inputs = Inputs(spark, data_dir)
    return feed.dedupe_batch(inputs.vendor_bars, inputs.load_runs)


def skipped_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist symbols with no usable bar, and the reason, for each run in the feed."""
    inputs = Inputs(spark, data_dir)
    bars = inputs.vendor_bars
    return feed.skipped_tickers(bars, inputs.watchlist, loads=bars.select("run_id"))


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed and return the quarantined bars with their rejection reason."""
    warehouse = scratch_warehouse(spark)
    upkeep.validate_feed(warehouse, Inputs(spark, data_dir).vendor_bars)
    rejected = warehouse.rejected_bars.read()
    return rejected.select("bar_id", "run_id", *BAR_KEY, "reason", "bad_fields")


def unpivot_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the vendor's wide frames into bars, quarantining unreadable frames."""
    frames = Inputs(spark, data_dir).vendor_frames
    return upkeep.read_frames(scratch_warehouse(spark), frames).drop("fetched_at")


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of tickers and bars per day, per month and overall."""
    return feed.approx_feed_coverage(Inputs(spark, data_dir).vendor_bars)
