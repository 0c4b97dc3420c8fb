import pytest
from pyspark.sql import functions as F

from barhouse.analytics import screens
from barhouse.operators import models
from barhouse.operators.dedupe import current_bars
from barhouse.queries.common import read_bars
from tests.support import (
    MONDAY,
    assert_same_rows,
    collect_column,
    make_df,
    make_price_history,
    make_price_row,
    session,
    collect_sorted_tuples,
    utc,
)

RISING_PRICES = make_price_history(
    [100.0 + n for n in range(52)], volumes=[1000] * 51 + [2000]
)


def test_deduplication_keeps_entire_latest_row_including_nulls():
    latest_row = make_price_row(
        "AAA", MONDAY, None, volume=7, run_ts=utc("2026-02-01T00:00")
    )
    prices_df = make_df(
        [
            latest_row,
            make_price_row("AAA", MONDAY, 10.0),
            latest_row,
            make_price_row("aaa", MONDAY, 1.0),
        ]
    )
    bars = current_bars(prices_df)
    assert collect_sorted_tuples(bars, "ticker", "close", "volume") == [
        ("AAA", None, 7),
        ("aaa", 1.0, 1000),
    ]


def test_daily_metrics_for_linearly_rising_prices():
    metrics_df = models.stock_daily_metrics(make_df(RISING_PRICES))
    assert collect_sorted_tuples(metrics_df)[0][3:] == (None, 100, 100, 100)
    assert collect_sorted_tuples(metrics_df)[-1][3:] == pytest.approx(
        (1 / 150, 146.5, 141.5, 126.5)
    )


def test_daily_return_handles_null_and_zero_closes():
    metrics_df = models.stock_daily_metrics(
        make_df(make_price_history([10.0, 0.0, 5.0, None, 5.0]))
    )
    assert collect_column(metrics_df, "daily_return") == [None, -1, None, None, None]
    assert collect_column(metrics_df, "ma_10") == [10, 5, 5, 5, 5]


def test_mart_requires_52_bars_per_ticker():
    assert models.mart_stock_features(make_df(RISING_PRICES[:51])).isEmpty()
    (row,) = collect_sorted_tuples(
        models.mart_stock_features(make_df(RISING_PRICES)).drop("vol_20d")
    )
    expected_returns = (1 / 150, 151 / 146 - 1, 151 / 131 - 1, 151 / 101 - 1)
    assert row[2:] == pytest.approx(
        (151, 2000, 150, *expected_returns, 1000, 150, 151 / 150, 1, 1, 1)
    )


def test_short_history_ticker_affects_ranks_but_is_excluded_from_mart(either_size):
    short_history = make_price_history([1.1**n for n in range(30)], "YOUNG", start=22)
    mart_df = models.mart_stock_features(make_df(RISING_PRICES + short_history))
    assert collect_sorted_tuples(
        screens.daily_screener(mart_df), "ticker", "momentum_rank"
    ) == [("AAA", 2)]


def test_strict_mart_drops_null_baselines_after_ranking():
    null_volume_history = make_price_history(
        [1.1**n for n in range(52)], "SILENT", volumes=[None] * 52
    )
    bars = make_df(RISING_PRICES + null_volume_history)
    assert models.mart_stock_features(bars).count() == 2
    strict_df = models.mart_stock_features(bars, strict=True)
    assert collect_sorted_tuples(strict_df, "ticker", "momentum_rank") == [("AAA", 2)]


def test_latest_mart_day_can_precede_latest_bar():
    short_history = make_price_history([1.1**n for n in range(45)], "YOUNG", start=22)
    invalid_history = make_price_history(
        [1.0, 0.0] + [1.2**n for n in range(50)] + [None] * 25, "BROKEN"
    )
    bars = make_df(RISING_PRICES + short_history + invalid_history)
    latest_df = models.latest_mart_day(bars)
    assert collect_sorted_tuples(latest_df, "trade_date", "momentum_rank") == [
        (session(51), 3)
    ]
    assert_same_rows(latest_df, models.mart_stock_features(bars))


def test_features_have_no_lookahead_bias(spark, messy_data, large_inputs):
    bars = read_bars(spark, messy_data)
    before_cutoff = F.col("trade_date") < session(40)
    assert_same_rows(
        models.mart_stock_features(bars.filter(before_cutoff)),
        models.mart_stock_features(bars).filter(before_cutoff),
    )
