"""Explicit schemas for every input and stored table. No schema is inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_DATE = DateType()
_INSTANT = TimestampType()
_DOUBLE = DoubleType()
_LONG = LongType()
_INT = IntegerType()

BAR_KEY = ("ticker", "trade_date")
PRICE_FIELDS = ("open", "high", "low", "close")
BAR_FIELDS = (*PRICE_FIELDS, "volume")

_KEY = {"ticker": _STRING, "trade_date": _DATE}
_PRICES = dict.fromkeys(PRICE_FIELDS, _DOUBLE)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _extend_schema(schema: StructType, **columns: DataType) -> StructType:
    return StructType([*schema, *_build_schema(**columns)])


# Inputs

STOCK_PRICES = _build_schema(**_KEY, **_PRICES, volume=_LONG, run_ts=_INSTANT)
VENDOR_BARS = _build_schema(
    bar_id=_LONG, run_id=_LONG, **_KEY, **_PRICES, volume=_DOUBLE, fetched_at=_INSTANT
)
VENDOR_FRAMES = _build_schema(
    frame_id=_LONG, trade_date=_DATE, fetched_at=_INSTANT, payload=_STRING
)
WATCHLIST = _build_schema(list_id=_LONG, tickers=_STRING)
LOAD_RUNS = _build_schema(
    run_id=_LONG, run_ts=_INSTANT, run_kind=_STRING, backfill_date=_DATE
)
MARKET_HOLIDAYS = _build_schema(holiday_date=_DATE, holiday_name=_STRING)
SPLIT_NOTICES = _build_schema(
    notice_id=_LONG, ticker=_STRING, ex_date=_DATE, ratio=_DOUBLE, announced_at=_INSTANT
)
TRADE_TICKS = _build_schema(
    trade_id=_LONG,
    ticker=_STRING,
    traded_at=_INSTANT,
    price=_DOUBLE,
    shares=_LONG,
    reported_at=_INSTANT,
)

# Models

FACT = _build_schema(**_KEY, **_PRICES, volume=_LONG)
METRICS = _build_schema(
    **_KEY,
    close=_DOUBLE,
    daily_return=_DOUBLE,
    ma_10=_DOUBLE,
    ma_20=_DOUBLE,
    ma_50=_DOUBLE,
)
FEATURES = _build_schema(
    **_KEY,
    close=_DOUBLE,
    volume=_LONG,
    prev_close=_DOUBLE,
    daily_return=_DOUBLE,
    return_5d=_DOUBLE,
    return_20d=_DOUBLE,
    return_50d=_DOUBLE,
    vol_20d=_DOUBLE,
    avg_volume_20d=_DOUBLE,
    high_20d=_DOUBLE,
    pct_of_20d_high=_DOUBLE,
    is_volume_spike=_INT,
    is_breakout_candidate=_INT,
)
MART = _extend_schema(FEATURES, momentum_rank=_INT)
REVISIONS = _build_schema(
    **_KEY,
    version=_INT,
    **_PRICES,
    volume=_LONG,
    valid_from=_INSTANT,
    valid_to=_INSTANT,
)
ADJUSTED_PRICES = _build_schema(**_KEY, **_PRICES, volume=_DOUBLE, split_factor=_DOUBLE)

# Incremental refresh state, stored to avoid rescanning history

LOOKBACK_BAR = _build_schema(trade_date=_DATE, close=_DOUBLE, volume=_LONG)
LOOKBACK_STATE = _build_schema(
    ticker=_STRING,
    earlier_closes=_LONG,
    milestones=ArrayType(_DATE),
    bars=ArrayType(LOOKBACK_BAR),
)
MONTH_SUMMARIES = _build_schema(
    ticker=_STRING,
    month_start=_DATE,
    last_date=_DATE,
    closes=_LONG,
    first_close=_DOUBLE,
    last_close=_DOUBLE,
    inner_peak=_DOUBLE,
)

# Quarantine and audit tables

REJECTED_BARS = _extend_schema(VENDOR_BARS, reason=_STRING, bad_fields=_STRING)
REJECTED_FRAME_BARS = _build_schema(
    frame_id=_LONG,
    **_KEY,
    **_PRICES,
    volume=_DOUBLE,
    fetched_at=_INSTANT,
    bad_fields=_STRING,
)
SKIPPED_TICKERS = _build_schema(run_id=_LONG, run_ts=_INSTANT, **_KEY, reason=_STRING)
LOAD_EXCEPTIONS = _extend_schema(VENDOR_BARS, outcome=_STRING)
FAILED_PRICES = _extend_schema(
    STOCK_PRICES, copies=_LONG, failed_tests=ArrayType(_STRING)
)
QUALITY_REPORTS = _build_schema(
    checked_on=_DATE, test_name=_STRING, failures=_LONG, status=_STRING
)

# Streaming tables

LIVE_PRICES = _extend_schema(STOCK_PRICES, bar_id=_LONG)
SEEN_BARS = _build_schema(bar_id=_LONG, hour_start=_INSTANT, defect=_STRING)
FEED_HEALTH = _build_schema(
    hour_start=_INSTANT,
    bars=_LONG,
    keyless_bars=_LONG,
    empty_bars=_LONG,
    incomplete_bars=_LONG,
    complete_bars=_LONG,
)
SEEN_TRADES = _extend_schema(TRADE_TICKS, candle_start=_INSTANT)
MINUTE_CANDLES = _build_schema(
    ticker=_STRING,
    candle_start=_INSTANT,
    **_PRICES,
    volume=_LONG,
    trades=_LONG,
    late_trades=_LONG,
)
BREAKOUT_LEVELS = _build_schema(
    ticker=_STRING, valid_after=_DATE, valid_through=_DATE, high_20d=_DOUBLE
)
BREAKOUT_ALERTS = _build_schema(
    **_KEY, trade_id=_LONG, traded_at=_INSTANT, price=_DOUBLE, high_20d=_DOUBLE
)

# Change logs and checkpoints

CHANGE_LOG = _build_schema(**_KEY)
LOAD_CHECKPOINT = _build_schema(run_ts=_INSTANT)
