"""Hourly counts of keyless, empty, incomplete and complete vendor bars."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barhouse.functions import validity
from barhouse.functions.clock import floor_to
from barhouse.schemas import VENDOR_BARS
from barhouse.streaming.arrivals import Arrivals
from barhouse.streaming.tables import LiveWarehouse

_DEFECTS_BY_METRIC = {
    "keyless_bars": validity.NO_KEY,
    "empty_bars": validity.EMPTY,
    "incomplete_bars": validity.INCOMPLETE,
    "complete_bars": None,
}


def take_vendor_bars(warehouse: LiveWarehouse, bars: DataFrame) -> None:
    """Record new bars, then recompute the counts for the hours the batch spans.

    Recomputing instead of incrementing keeps this idempotent for duplicate bars or batches.
    """
    classified_df = bars.select(
        "bar_id",
        floor_to("fetched_at", timedelta(hours=1)).alias("hour_start"),
        validity.rejection_reason().alias("defect"),
    )
    warehouse.seen_bars.insert_missing(classified_df.distinct())
    hourly_counts_df = (
        warehouse.seen_bars.read_near(classified_df)
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("bars"),
            *(
                F.count_if(F.col("defect").eqNullSafe(defect)).alias(metric)
                for metric, defect in _DEFECTS_BY_METRIC.items()
            ),
        )
    )
    warehouse.feed_health.upsert(hourly_counts_df)


def stream_feed_health(warehouse: LiveWarehouse, source: Arrivals) -> StreamingQuery:
    """Start a stream that maintains the hourly counts. Duplicate and late bars count once."""
    return source.start(
        warehouse.spark, VENDOR_BARS, partial(take_vendor_bars, warehouse)
    )
