"""Jobs that validate the feed and repair or restate the price table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions import validity
from barhouse.operators import feed, frames, merge, quality
from barhouse.operators.calendar import find_missing_session_dates
from barhouse.operators.dedupe import current_bars, keep_last
from barhouse.plans.warehouse import Warehouse, frees_scratch
from barhouse.schemas import BAR_FIELDS, BAR_KEY
from barhouse.sources.scratch import stage


@frees_scratch
def purge_duplicates(warehouse: Warehouse) -> None:
    """Deduplicate the price table, keeping the latest row for each ticker and date.

    Only partitions with duplicate keys are rewritten, so this writes nothing to a clean table.
    """
    table = warehouse.prices
    duplicate_keys = table.read().groupBy(*BAR_KEY).count().filter(F.col("count") > 1)
    if days := [
        day for (day,) in duplicate_keys.select("trade_date").distinct().collect()
    ]:
        table.replace_dates(days, current_bars(table.read_dates(days)))


def upsert_prices(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Upsert the latest valid download of each bar, and return those rows with their action."""
    return warehouse.prices.upsert(feed.latest_downloaded_prices(bars))


@frees_scratch
def validate_feed(warehouse: Warehouse, bars: DataFrame) -> None:
    """Route each vendor bar to the accepted or quarantine table, skipping those already stored."""
    warehouse.accepted_bars.insert_missing(
        bars.filter(validity.is_storable()).distinct()
    )
    warehouse.rejected_bars.insert_missing(feed.rejected_bars(bars))


def check_prices(
    warehouse: Warehouse, prices: DataFrame, holidays: DataFrame, today: date
) -> DataFrame:
    """Copy price rows that fail a quality check to quarantine, and return the count per check."""
    warehouse.failed_prices.replace(quality.failed_prices(prices, holidays))
    return quality.price_quality_report(prices, warehouse.failed_prices.read(), today)


def fill_gaps(warehouse: Warehouse, bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Backfill each missing session for which a final vendor bar is available.

    Returns every session that was missing, with a ``filled`` flag and any inserted values.
    """
    gaps = stage(
        find_missing_session_dates(warehouse.prices.read(), holidays).select(*BAR_KEY)
    )
    backfill = feed.latest_downloaded_prices(bars.filter(feed.is_final())).join(
        gaps, list(BAR_KEY), "left_semi"
    )
    inserted = warehouse.prices.apply(
        backfill.withColumn("action", F.lit(merge.INSERT))
    )
    return gaps.join(inserted, list(BAR_KEY), "left").select(
        *BAR_KEY, F.isnotnull("run_ts").alias("filled"), *BAR_FIELDS, "run_ts"
    )


def read_frames(warehouse: Warehouse, vendor_frames: DataFrame) -> DataFrame:
    """Quarantine unreadable frames and unpivot the remaining frames into bars."""
    warehouse.rejected_frames.insert_missing(frames.unreadable_frames(vendor_frames))
    return frames.unpivot_bars(vendor_frames)


@frees_scratch
def restate_history(warehouse: Warehouse, vendor_frames: DataFrame) -> None:
    """Upsert the latest complete download of each bar, and quarantine incomplete bars."""
    bars = stage(read_frames(warehouse, vendor_frames))
    warehouse.rejected_frame_bars.insert_missing(
        bars.filter(~validity.is_complete()).withColumn(
            "bad_fields", validity.bad_fields()
        )
    )
    complete_bars = bars.filter(validity.is_complete())
    latest_bars = keep_last(complete_bars, BAR_KEY, ["fetched_at", "frame_id"])
    warehouse.prices.upsert(feed.normalize_bars(latest_bars, F.col("fetched_at")))
