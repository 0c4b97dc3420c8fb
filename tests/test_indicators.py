"""Test indicators against hand-computed edge cases and row-by-row reference implementations."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from barhouse.analytics import (
    candles,
    drawdowns,
    rankings,
    returns,
    rolling,
    sequential,
    streaks,
    volume,
)
from barhouse.queries import sql
from barhouse.queries.common import read_bars
from barhouse.schemas import TRADE_TICKS
from tests.support import (
    MONDAY,
    assert_same_rows,
    collect_column,
    make_df,
    make_price_history,
    make_price_row,
    run_sql,
    get_sample_data_dir,
    session,
    settings,
    make_tick,
    collect_sorted_tuples,
    utc,
)

RISING_PRICES = make_price_history(
    [100.0 + n for n in range(52)], volumes=[1000] * 51 + [2000]
)
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}


def test_strict_windows_return_null_until_full():
    bars = make_df(RISING_PRICES)
    averages = collect_column(
        rolling.moving_average_strict(bars), "7day_moving_average"
    )
    assert averages[:7] == [None] * 6 + [103]
    non_strict = collect_column(rolling.rolling_volatility(bars), "daily_volatility")
    strict = collect_column(rolling.rolling_volatility_strict(bars), "daily_volatility")
    assert len(non_strict) == 50
    assert strict == [None] * 29 + non_strict[28:]


def test_recent_moving_average_excludes_rows_before_cutoff():
    recent_df = rolling.moving_average_recent(
        make_df(RISING_PRICES), today=session(51), days=1
    )
    assert collect_column(recent_df, "moving_average_7_day") == [150, 150.5]


def test_trailing_return_uses_40_row_window():
    top_rows = rankings.top_trailing_returns(
        make_df(RISING_PRICES + make_price_history([1.0, 9.0], "SHORT"))
    ).collect()
    assert [(row.ticker, row.first_close) for row in top_rows] == [
        ("AAA", 112),
        ("SHORT", None),
    ]


def test_top_gainers_are_ranked_and_filtered_on_rounded_returns():
    closes = {"D": 1050.04, "C": 1049.96, "B": 1049.94, "A": 1100.0}
    bars = [
        make_price_row(ticker, MONDAY, close, open=1000.0)
        for ticker, close in closes.items()
    ]
    top_df = rankings.top_daily_gainers(
        make_df([*bars, make_price_row("ZERO", MONDAY, 1.0, open=0.0)]), count=9
    )
    assert [(row.ticker, row.returns) for row in top_df.collect()] == [
        ("A", 10),
        ("C", 5),
        ("D", 5),
    ]


def test_default_and_strict_volume_spike_rules_differ():
    assert volume.volume_spikes(make_df(RISING_PRICES)).isEmpty()
    assert collect_column(
        volume.volume_spikes_strict(make_df(RISING_PRICES)), "avg_volume_20"
    ) == [1050]


def test_increase_from_zero_volume_counts_for_rising_days_but_not_streaks():
    bars = make_df(make_price_history([1.0] * 4, volumes=[0, 10, 20, 30]))
    assert streaks.rising_volume_streaks(bars).isEmpty()
    assert collect_column(volume.rising_volume_days(bars), "volume") == [20, 30]
    assert collect_column(rankings.lowest_volume_days(bars), "volume") == [10, 20, 30]


def test_decline_that_rounds_to_zero_breaks_down_streak():
    bars = make_df(
        make_price_history([1000.0, 990.0, 980.0, 979.99, 970.0, 960.0, 950.0])
    )
    streaks_df = streaks.down_streaks(bars, min_length=1)
    assert collect_sorted_tuples(streaks_df, "streak_group", "streak_length") == [
        (0, 2),
        (1, 3),
    ]
    assert streaks.longest_win_streak(bars).isEmpty()


def test_computes_drawdowns_and_episodes():
    bars = make_df(make_price_history([100.0, 120.0, 90.0, None, 90.0, 120.0, 60.0]))
    assert collect_column(drawdowns.drawdown(bars), "drawdown") == [
        0,
        0,
        -25,
        None,
        -25,
        0,
        -50,
    ]
    assert collect_sorted_tuples(drawdowns.drawdown_episodes(bars)) == [
        ("AAA", session(1), 120, session(2), 90, -25, 2, session(5)),
        ("AAA", session(5), 120, session(6), 60, -50, 1, None),
    ]


def test_monthly_returns_use_prior_month_close_and_exclude_total_loss():
    closes = {(1, 30): 100.0, (2, 2): 110.0, (2, 3): 99.0, (2, 4): 0.0}
    bars = make_df(
        [
            make_price_row("AAA", date(2026, *month_day), close)
            for month_day, close in closes.items()
        ]
    )
    assert collect_sorted_tuples(returns.monthly_returns(bars)) == [
        ("AAA", "2026-02", pytest.approx(-0.01))
    ]
    pivot_df = returns.monthly_returns_pivot(bars, {"2026-01": "Jan", "2026-02": "Feb"})
    assert collect_sorted_tuples(pivot_df, "Jan", "Feb") == [
        (None, pytest.approx(-0.01))
    ]


def test_intraday_chart_forward_fills_empty_intervals_until_market_close():
    ticks = [
        make_tick(2, "2026-01-05T20:41", 12.0),
        make_tick(1, "2026-01-05T20:41", 10.0),
        make_tick(1, "2026-01-05T20:41", 10.0),
        make_tick(3, "2026-01-05T20:50", 20.0),
        make_tick(4, "2026-01-05T21:00", 99.0),
    ]
    assert collect_sorted_tuples(
        candles.intraday_chart(make_df(ticks, TRADE_TICKS))
    ) == [
        ("AAA", utc("2026-01-05T20:40"), 10, 12, 10, 12, 20, 2, 11),
        ("AAA", utc("2026-01-05T20:45"), 12, 12, 12, 12, 0, 0, 11),
        ("AAA", utc("2026-01-05T20:50"), 20, 20, 20, 20, 10, 1, 14),
        ("AAA", utc("2026-01-05T20:55"), 20, 20, 20, 20, 0, 0, 14),
    ]


def test_approx_percentiles_are_within_rank_error_tolerance(spark):
    bars = read_bars(spark, get_sample_data_dir("sf0.01"))
    ratios = defaultdict(list)
    for trade_date, ratio in collect_sorted_tuples(
        volume.volume_ratios(bars), "trade_date", "volume_spike_ratio"
    ):
        ratios[f"{trade_date:%Y-%m}"].append(ratio)
        ratios["all"].append(ratio)

    estimates = volume.approx_spike_percentiles(bars).collect()
    assert {row.period: row.ratios for row in estimates} == {
        period: len(values) for period, values in ratios.items()
    }
    for row in estimates:
        for name, quantile in volume.PERCENTILES.items():
            lower_bound = np.quantile(
                ratios[row.period], quantile - 0.001, method="lower"
            )
            upper_bound = np.quantile(
                ratios[row.period], quantile + 0.001, method="higher"
            )
            assert lower_bound <= row[name] <= upper_bound


def test_exponential_averages_preserve_state_across_arrow_batches(spark, messy_data):
    expected = run_sql(sql.load_sql("exponential_averages"), messy_data)
    with settings(SMALL_ARROW_BATCH_SETTINGS):
        assert_same_rows(
            sequential.exponential_averages(read_bars(spark, messy_data)), expected
        )


def _compute_reference_trades(data_dir):
    mart_df = run_sql(sql.load_sql("mart_stock_features"), data_dir)
    signals = set(
        collect_sorted_tuples(mart_df, "ticker", "trade_date", "is_breakout_candidate")
    )
    bars = run_sql(sql.load_sql("current_bars"), data_dir)
    trades, open_trades, peaks = [], {}, {}
    for ticker, trade_date, close in collect_sorted_tuples(
        bars, "ticker", "trade_date", "close"
    ):
        if not close or close < 0:
            continue
        if trade := open_trades.get(ticker):
            trade[5] += 1
            peaks[ticker] = max(peaks[ticker], close)
            if close <= 0.9 * peaks[ticker]:
                trade[3], trade[4], trade[6] = trade_date, close, close / trade[2] - 1
                del open_trades[ticker]
        elif (ticker, trade_date, 1) in signals:
            trades.append([ticker, trade_date, close, None, None, 0, None])
            open_trades[ticker], peaks[ticker] = trades[-1], close
    return set(map(tuple, trades))


@pytest.mark.parametrize(
    "batches", [{}, SMALL_ARROW_BATCH_SETTINGS], ids=["whole", "cut"]
)
def test_trailing_stops_match_reference_implementation(spark, messy_data, batches):
    for data_dir in (messy_data, get_sample_data_dir("sf0.001")):
        expected = _compute_reference_trades(data_dir)
        assert {trade[3] is None for trade in expected} == {True, False}
        with settings(batches):
            actual = collect_sorted_tuples(
                sequential.trailing_stop_trades(read_bars(spark, data_dir))
            )
        assert len(actual) == len(expected) and set(actual) == expected


def test_trailing_stop_can_trigger_after_null_closes():
    bars = make_df(
        RISING_PRICES + make_price_history([None, None, 100.0, 200.0], start=52)
    )
    trades = sequential.trailing_stop_trades(bars)
    assert collect_sorted_tuples(trades, "entry_date", "exit_date", "bars_held") == [
        (session(51), session(54), 1)
    ]
