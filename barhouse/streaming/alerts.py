"""Breakout alerts for live trades that approach a ticker's 20-day high."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barhouse.functions import series
from barhouse.functions.clock import NEW_YORK
from barhouse.operators import merge
from barhouse.operators.dedupe import keep_first
from barhouse.operators.models import BASELINE_SPAN, BREAKOUT_THRESHOLD
from barhouse.operators.skew import salted_join
from barhouse.operators.trades import TRADE_ORDER, valid_trades
from barhouse.schemas import BAR_KEY, BREAKOUT_ALERTS, TRADE_TICKS
from barhouse.streaming.arrivals import Arrivals
from barhouse.streaming.tables import LiveWarehouse


def publish_breakout_levels(warehouse: LiveWarehouse, bars_df: DataFrame) -> None:
    """Write the 20-day highs that trades are compared against. Run after each daily load.

    A bar's level is valid from the next day through the date of the ticker's next bar. The
    latest levels are open-ended, which also puts them in a separate partition.
    """
    levels_df = bars_df.select(
        "ticker",
        F.col("trade_date").alias("valid_after"),
        F.coalesce(series.lead("trade_date"), F.lit(date.max)).alias("valid_through"),
        series.over_full_frame(F.max("close"), BASELINE_SPAN).alias("high_20d"),
    )
    warehouse.breakout_levels.replace(levels_df.filter(F.isnotnull("high_20d")))


def take_ticks(warehouse: LiveWarehouse, ticks: DataFrame) -> None:
    """Upsert the first breakout trade per ticker and day, unless an earlier alert exists."""
    trade_date = NEW_YORK.local_date("traded_at")
    first_day, last_day = ticks.agg(F.min(trade_date), F.max(trade_date)).first()
    if first_day is None:
        return
    levels_df = warehouse.breakout_levels.read(since=first_day).filter(
        F.col("valid_after") < last_day
    )
    breakouts_df = (
        salted_join(valid_trades(ticks), levels_df, ["ticker"], sample_from=ticks)
        .withColumn("trade_date", trade_date)
        .filter(
            (F.col("trade_date") > F.col("valid_after"))
            & (F.col("trade_date") <= F.col("valid_through"))
            & (F.col("price") >= F.col("high_20d") * BREAKOUT_THRESHOLD)
        )
        .select(*BREAKOUT_ALERTS.names)
    )
    warehouse.breakout_alerts.upsert(
        keep_first(breakouts_df, BAR_KEY, TRADE_ORDER),
        update_if=merge.is_earlier(*TRADE_ORDER),
    )


def stream_breakout_alerts(
    warehouse: LiveWarehouse, source: Arrivals
) -> StreamingQuery:
    """Start a stream that maintains one alert per ticker and day, using the published levels."""
    return source.start(warehouse.spark, TRADE_TICKS, partial(take_ticks, warehouse))
