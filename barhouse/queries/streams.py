"""Streaming queries that replay a recorded input in micro-batches and return the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barhouse.queries.common import read_bars
from barhouse.sources.inputs import Inputs
from barhouse.sources.partitions import Grain
from barhouse.sources.scratch import new_scratch_path
from barhouse.streaming import alerts, candles, feed_health, prices
from barhouse.streaming.arrivals import replay
from barhouse.streaming.tables import LiveWarehouse


def _scratch_warehouse(spark: SparkSession, grain: Grain = "month") -> LiveWarehouse:
    return LiveWarehouse(spark, new_scratch_path(spark, "live"), grain=grain)


def stream_load(spark: SparkSession, data_dir: str, grain: Grain = "day") -> DataFrame:
    """Stream the vendor feed for the watchlist and return the resulting price table."""
    inputs = Inputs(spark, data_dir)
    warehouse = _scratch_warehouse(spark, grain)
    bar_stream = replay(inputs.vendor_bars, "fetched_at")
    prices.stream_load(
        warehouse, bar_stream, lambda: inputs.watchlist
    ).awaitTermination()
    return warehouse.prices.read()


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new, late and corrected prices and return the resulting feature mart."""
    warehouse = _scratch_warehouse(spark)
    price_stream = replay(Inputs(spark, data_dir).prices, "run_ts")
    prices.stream_features(warehouse, price_stream).awaitTermination()
    return warehouse.mart.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-key, empty, incomplete and complete bars per hour in the streamed feed."""
    warehouse = _scratch_warehouse(spark)
    bar_stream = replay(Inputs(spark, data_dir).vendor_bars, "fetched_at")
    feed_health.stream_feed_health(warehouse, bar_stream).awaitTermination()
    return warehouse.feed_health.read()


def stream_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed trades into one-minute candles, corrected for late-arriving trades."""
    warehouse = _scratch_warehouse(spark)
    trade_stream = replay(Inputs(spark, data_dir).trade_ticks, "reported_at")
    candles.stream_minute_candles(warehouse, trade_stream).awaitTermination()
    return warehouse.minute_candles.read()


def stream_breakout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first streamed trade within 1% of the 20-day high, per ticker and day."""
    warehouse = _scratch_warehouse(spark)
    alerts.publish_breakout_levels(warehouse, read_bars(spark, data_dir))
    trade_stream = replay(Inputs(spark, data_dir).trade_ticks, "reported_at")
    alerts.stream_breakout_alerts(warehouse, trade_stream).awaitTermination()
    return warehouse.breakout_alerts.read()
