"""Live one-minute candles from the trade feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barhouse.analytics.candles import MINUTE, minute_candles
from barhouse.functions.clock import floor_to
from barhouse.operators.skew import salted_join
from barhouse.operators.trades import valid_trades
from barhouse.schemas import TRADE_TICKS
from barhouse.streaming.arrivals import Arrivals
from barhouse.streaming.tables import LiveWarehouse


def take_ticks(warehouse: LiveWarehouse, ticks: DataFrame) -> None:
    """Insert new trades, then recompute the candles affected by the batch."""
    candle_key = warehouse.minute_candles.key
    ticks = ticks.withColumn("candle_start", floor_to("traded_at", MINUTE))
    warehouse.trades.insert_missing(valid_trades(ticks))
    affected_keys_df = ticks.select(*candle_key).distinct()
    trades_df = salted_join(
        warehouse.trades.read_near(ticks), affected_keys_df, candle_key, "left_semi"
    )
    warehouse.minute_candles.upsert(minute_candles(trades_df))


def stream_minute_candles(warehouse: LiveWarehouse, source: Arrivals) -> StreamingQuery:
    """Start a stream that maintains the candle table. Late trades update their candles."""
    return source.start(warehouse.spark, TRADE_TICKS, partial(take_ticks, warehouse))
