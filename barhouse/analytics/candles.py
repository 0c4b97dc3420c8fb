"""OHLCV candles for charts: weekly and monthly from daily bars, intraday from trades."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.clock import NEW_YORK, Exchange, floor_to
from barhouse.operators.trades import TRADE_ORDER, valid_trades
from barhouse.schemas import PRICE_FIELDS

MINUTE = timedelta(minutes=1)

# A trade is late if the venue reports it more than this long after execution.
LATENESS_THRESHOLD = timedelta(seconds=60)


def period_candles(
    bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll up daily bars by ticker and period, including partial periods and ignoring nulls."""

    def date_if_not_null(field: str) -> Column:
        return F.when(F.isnotnull(field), F.col("trade_date"))

    period_starts = F.map_from_arrays(
        F.lit(list(periods)),
        F.array(*(F.trunc("trade_date", period) for period in periods)),
    )
    # Repartition before exploding so each bar is shuffled once, not once per period type.
    return (
        bars.repartition("ticker")
        .select("*", F.explode(period_starts).alias("period", "period_start"))
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", date_if_not_null("close")).alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bars"),
        )
    )


def _aggregate_candles(
    trades: DataFrame, width: timedelta, *extra_aggs: Column
) -> DataFrame:
    sort_key = F.struct(*TRADE_ORDER)
    return trades.groupBy(
        "ticker", floor_to("traded_at", width).alias("candle_start")
    ).agg(
        F.min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", sort_key).alias("close"),
        F.sum("shares").alias("volume"),
        F.count("*").alias("trades"),
        *extra_aggs,
    )


def minute_candles(trades: DataFrame) -> DataFrame:
    """Aggregate valid trades into one-minute candles per ticker, with a count of late trades."""
    delay_micros = F.unix_micros("reported_at") - F.unix_micros("traded_at")
    is_late = delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
    return _aggregate_candles(trades, MINUTE, F.count_if(is_late).alias("late_trades"))


def intraday_chart(
    ticks: DataFrame, width: timedelta = 5 * MINUTE, exchange: Exchange = NEW_YORK
) -> DataFrame:
    """Build gap-filled candles with running VWAP from each ticker's first daily trade to the close.

    Intervals without trades are forward-filled with the last close. ``width`` should divide 30
    minutes evenly so that candles align with the market open and close.
    """
    trades = valid_trades(ticks.filter(exchange.in_trading_hours("traded_at")))
    candles = _aggregate_candles(
        trades, width, F.sum(F.col("price") * F.col("shares")).alias("turnover")
    )

    day_window = Window.partitionBy("ticker", "day").orderBy("candle_start")
    covered_until = F.coalesce(
        F.lead("candle_start").over(day_window), exchange.closing_instant("day")
    )
    interval_starts = F.sequence(
        F.unix_seconds("candle_start"),
        F.unix_seconds("covered_until") - 1,
        F.lit(int(width.total_seconds())),
    )
    is_gap = F.col("intervals_since_trade") > 0
    return (
        candles.withColumn("day", exchange.local_date("candle_start"))
        .withColumns(
            {
                "vwap": F.sum("turnover").over(day_window)
                / F.sum("volume").over(day_window),
                "covered_until": covered_until,
            }
        )
        .select(
            "*", F.posexplode(interval_starts).alias("intervals_since_trade", "start")
        )
        .select(
            "ticker",
            F.timestamp_seconds("start").alias("candle_start"),
            *(
                F.when(is_gap, F.col("close")).otherwise(F.col(c)).alias(c)
                for c in PRICE_FIELDS
            ),
            *(
                F.when(is_gap, 0).otherwise(F.col(c)).alias(c)
                for c in ("volume", "trades")
            ),
            "vwap",
        )
    )
