"""Table definitions for the streaming warehouse."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from barhouse import schemas
from barhouse.plans.warehouse import Warehouse
from barhouse.sources.partitions import Grain


class LiveWarehouse(Warehouse):
    """A warehouse written by streaming jobs. Its root must not be shared with batch loads.

    Rows can arrive out of order, so the price and fact tables also store the ordering columns
    that determine the latest row for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        strict_mart: bool = False,
        grain: Grain | None = None,
    ) -> None:
        super().__init__(spark, root, strict_mart, grain)
        self.prices = replace(self.prices, schema=schemas.LIVE_PRICES)
        self.fact = replace(self.fact, schema=schemas.STOCK_PRICES)

        hourly_table = partial(self._table, dated_by="hour_start")
        self.seen_bars = hourly_table(
            "seen_bars", schemas.SEEN_BARS, key=("bar_id",), grain="day"
        )
        self.feed_health = hourly_table(
            "reports/feed_health", schemas.FEED_HEALTH, key=("hour_start",)
        )

        minute_table = partial(self._table, dated_by="candle_start", grain="hour")
        self.trades = minute_table("trades", schemas.SEEN_TRADES, key=("trade_id",))
        self.minute_candles = minute_table(
            "minute_candles", schemas.MINUTE_CANDLES, key=("ticker", "candle_start")
        )

        self.breakout_levels = self._table(
            "breakout_levels",
            schemas.BREAKOUT_LEVELS,
            key=("ticker", "valid_through"),
            dated_by="valid_through",
        )
        self.breakout_alerts = self._table(
            "breakout_alerts", schemas.BREAKOUT_ALERTS, grain="day"
        )
