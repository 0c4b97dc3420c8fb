"""Test queries against small inputs with hand-calculated expected results."""

import math
from datetime import date

import pytest
from pytest import approx

from barhouse.queries.catalog import QUERIES
from tests.support import (
    MONDAY,
    evening_of,
    make_price_history,
    make_price_row,
    session,
    make_tick,
    collect_sorted_tuples,
    utc,
    make_vendor_bar,
    write_inputs,
)

TUESDAY = session(1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, params=None, **tables):
        input_dir = write_inputs(tmp_path, **tables)
        return QUERIES[query_name](spark, input_dir, **(params or {})).toArrow()

    return run_query


def make_surge_history(ticker, closes, start=0):
    """Build a price history whose last bar has twice the baseline volume."""
    return make_price_history(
        closes, ticker, [1000] * (len(closes) - 1) + [2000], start
    )


def make_breakout_history(ticker, close, later=()):
    """Build a history flat at 100 with a breakout to ``close`` on its first day in the mart."""
    return make_surge_history(ticker, [100.0] * 51 + [close]) + make_price_history(
        later, ticker, start=52
    )


@pytest.mark.parametrize("name", ["trading_signals_latest", "trading_signals_on_date"])
def test_signals_require_thirty_returns_and_filter_on_rounded_values(run, name):
    prices = [
        # The first bar has no return, so its close of 200 is excluded from the running peak.
        *make_surge_history("PASSES", [200.0] + [100.0] * 29 + [110.0]),
        *make_surge_history("TOO_YOUNG", [100.0] * 29 + [110.0], start=1),
        *make_surge_history("ROUNDS_TO_AVERAGE", [100.0] * 30 + [100.004]),
        *make_surge_history("ROUNDS_TO_LIMIT", [100.0] * 2 + [90.0] * 28 + [95.004]),
        *make_price_history([100.0] * 30 + [110.0], "QUIET"),
    ]
    params = {}
    if name == "trading_signals_on_date":
        params = {"day": session(30)}
        prices += make_price_history([500.0], "PASSES", start=31)
    # The sample stddev of returns -0.5, 0.1 and 28 zeros is sqrt((0.26 - 0.16 / 30) / 29) = 9.37%.
    assert collect_sorted_tuples(run(name, params, stock_prices=prices)) == [
        (
            "PASSES",
            session(30),
            110,
            2000,
            100.5,
            9.45,
            9.37,
            0,
            1050,
            approx(2000 / 1050),
        )
    ]


def test_monthly_volatility_ranks_rounded_values_and_includes_cross_month_returns(run):
    prices = [
        *make_price_history([100.0, 110.0, 99.0], "FIRST", start=19),
        *make_price_history([100.0, 110.001, 99.0], "SLIGHTLY_WILDER", start=19),
        *make_price_history([100.0, 300.0], "A_SINGLE_RETURN", start=19),
    ]
    assert collect_sorted_tuples(run("most_volatile_monthly", stock_prices=prices)) == [
        ("FIRST", 2026, 2, 14.14, 1)
    ]


def test_robust_monthly_volatility_requires_fifteen_days_and_is_not_rounded(run):
    prices = [
        *make_price_history([100.0] * 15 + [115.0], "FIRST"),
        *make_price_history([100.0] * 15 + [115.001], "SLIGHTLY_WILDER"),
        *make_price_history([100.0] * 14 + [900.0], "FOURTEEN_DAYS"),
    ]
    assert collect_sorted_tuples(
        run("most_volatile_monthly_robust", stock_prices=prices)
    ) == [("SLIGHTLY_WILDER", 2026, 1, approx(15.001 / math.sqrt(15)), 15, 1)]


def test_scan_returns_non_empty_watchlist_bars_in_half_open_date_range(
    run, either_size
):
    bars = [
        *[make_vendor_bar(1, "AAA", MONDAY, 5.0, close=math.nan)] * 2,
        make_vendor_bar(2, "AAA", TUESDAY, 5.0),
        make_vendor_bar(3, "AAA", MONDAY, math.nan),
        make_vendor_bar(4, "aaa", MONDAY, 5.0),
    ]
    date_range = {"start": MONDAY, "end": TUESDAY}
    result = run(
        "scan_bars", date_range, vendor_bars=bars, watchlist=[(1, "AAA"), (2, "AAA")]
    )
    assert collect_sorted_tuples(result, "bar_id", "open", "close") == [(1, 5, None)]


def test_latest_bar_orders_by_trade_date_then_fetch_time_then_id(run):
    late_fetch_ts = utc("2026-03-01T00:00")
    bars = [
        make_vendor_bar(1, "AAA", TUESDAY, 1.0, fetched_at=late_fetch_ts),
        make_vendor_bar(2, "AAA", TUESDAY, 2.0, fetched_at=late_fetch_ts),
        make_vendor_bar(3, "AAA", TUESDAY, 3.0),
        make_vendor_bar(4, "AAA", MONDAY, 4.0, fetched_at=utc("2026-04-01T00:00")),
        make_vendor_bar(5, "AAA", session(2), None),
    ]
    assert collect_sorted_tuples(
        run("latest_bar", vendor_bars=bars), "trade_date", "close"
    ) == [(TUESDAY, 2)]


def test_dedupe_batch_keeps_first_complete_bar_per_run(run, either_size):
    bars = [
        make_vendor_bar(1, "AAA", MONDAY, 1.0, low=math.inf),
        make_vendor_bar(2, "AAA", MONDAY, 2.9),
        make_vendor_bar(3, "AAA", MONDAY, 3.0),
        make_vendor_bar(4, "AAA", MONDAY, 4.0, run_id=2),
    ]
    load_runs = [
        (1, evening_of(MONDAY), "schedule"),
        (2, evening_of(TUESDAY), "manual"),
    ]
    result = run("dedupe_batch", vendor_bars=bars, load_runs=load_runs)
    assert collect_sorted_tuples(result, "run_id", "close", "volume", "run_ts") == [
        (1, 2.9, 2, evening_of(MONDAY)),
        (2, 4, 4, evening_of(TUESDAY)),
    ]


BREAKOUTS = [
    *make_breakout_history("STRONG", 125.0, [125.0] * 4 + [100.0]),
    *make_breakout_history("FAIR", 108.0, [108.0] * 4 + [162.0]),
    *make_breakout_history("WEAK", 104.0),
]


def test_backtest_ranks_picks_and_computes_five_bar_forward_returns(run):
    assert collect_sorted_tuples(run("screener_backtest", stock_prices=BREAKOUTS)) == [
        (session(51), 1, "STRONG", 125, approx(0.25), approx(-0.2), None),
        (session(51), 2, "FAIR", 108, approx(0.08), approx(0.5), None),
    ]


def test_threshold_sweep_counts_picks_per_parameter_combination(run):
    stats_by_thresholds = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            run("screener_threshold_sweep", stock_prices=BREAKOUTS)
        )
    }
    assert len(stats_by_thresholds) == 48
    assert stats_by_thresholds[5, 2, 185] == (2, approx(0.15), 0.5)
    assert stats_by_thresholds[10, 50, 100] == (1, approx(-0.2), 0)
    assert stats_by_thresholds[0, 50, 200] == (0, None, None)


def test_momentum_deciles_use_per_date_ticker_count(run, either_size):
    rows = collect_sorted_tuples(run("momentum_decile_returns", stock_prices=BREAKOUTS))
    assert rows == [
        ("2026-03", 1, 1, approx(-0.2), 0),
        ("2026-03", 4, 1, approx(0.5), 1),
        ("2026-03", 6, 0, None, None),
        ("2026-03", 7, 0, None, None),
    ]


def test_market_breadth_counts_and_accumulates_advances_and_declines(run, either_size):
    rows = collect_sorted_tuples(run("market_breadth", stock_prices=BREAKOUTS))
    assert rows[0] == (session(51), 3, 3, 0, 3, 3, 3, approx(0.08), 3)
    assert rows[1] == (session(52), 2, 0, 0, 0, 0, 0, 0, 3)
    assert rows[5:] == [(session(56), 2, 1, 1, 1, 0, 0, approx(0.15), 3)]


def test_watchlist_screener_ranks_within_each_list_and_keeps_market_rank(
    run, either_size
):
    prices = [row for row in BREAKOUTS if row["trade_date"] <= session(51)]
    watchlist = [
        (1, "FAIR"),
        (1, "FAIR"),
        (1, "WEAK"),
        (2, "FAIR"),
        (2, "STRONG"),
        (3, "strong"),
    ]
    result = run("watchlist_screener", stock_prices=prices, watchlist=watchlist)
    assert collect_sorted_tuples(
        result, "list_id", "list_rank", "ticker", "momentum_rank"
    ) == [
        (1, 1, "FAIR", 2),
        (2, 1, "STRONG", 1),
        (2, 2, "FAIR", 2),
    ]


def test_portfolio_holds_picks_for_five_days_and_adjusts_for_splits(run):
    split_notice = (1, "STRONG", session(56), 1.25, evening_of(MONDAY))
    prices = [
        *BREAKOUTS,
        make_price_row("FAIR", session(54), 54.0, run_ts=utc("2026-06-01T00:00")),
    ]
    prices += make_price_history([1.0], "OTHER", start=57)
    rows = collect_sorted_tuples(
        run("screener_portfolio", stock_prices=prices, split_notices=[split_notice])
    )
    assert {row[1:] for row in rows[:52]} == {(0, 0, 0, 0, 1, 0)}
    assert [row[1:] for row in rows[52:]] == [
        approx((2, 0.2, 0.2, 0, 1, 0)),
        approx((2, 0.2, 0, 0, 1, 0)),
        approx((2, 0.2, 0, -0.05, 0.95, -5)),
        approx((2, 0.2, 0, 0.1, 1.045, 0)),
        approx((2, 0.2, 0, 0.05, 1.09725, 0)),
        approx((0, 0, 0.2, 0, 1.09725, 0)),
    ]


def test_watchlist_monthly_return_compounds_daily_mean_of_traded_tickers(
    run, either_size
):
    prices = make_price_history([100.0, 110.0, 121.0]) + make_price_history(
        [100.0, 130.0, 0.0], "BUST"
    )
    watchlist = [(1, "AAA"), (1, "AAA"), (1, "BUST"), (1, "UNKNOWN")]
    result = run("watchlist_monthly_returns", stock_prices=prices, watchlist=watchlist)
    assert collect_sorted_tuples(result) == [
        (1, "2026-01", 2, 2, approx(1.2 * 1.1 - 1))
    ]


def test_value_at_risk_uses_fifth_worst_of_previous_hundred_returns(run, either_size):
    closes = [100.0]
    for daily_return in [0.0] * 95 + [-0.05, -0.04, -0.03, -0.02, -0.01, -0.01, -0.5]:
        closes.append(closes[-1] * (1 + daily_return))
    result = run(
        "watchlist_value_at_risk",
        stock_prices=make_price_history(closes),
        watchlist=[(7, "AAA")] * 2,
    )
    assert collect_sorted_tuples(result) == [
        (7, session(101), 1, approx(-0.01), approx(0.01), approx(0.03), False, 0),
        (7, session(102), 1, approx(-0.5), approx(0.01), approx(0.03), True, 0.5),
    ]


def make_alternating_history(ticker, size, days=60):
    """Build a price history whose daily returns alternate between ``size`` and ``-size``."""
    closes = [100.0]
    for day in range(days):
        closes.append(closes[-1] * (1 + size * (-1) ** day))
    return make_price_history(closes, ticker)


def test_beta_is_regression_slope_against_equal_weight_market(run):
    prices = (
        make_alternating_history("CALM", 0.01)
        + make_alternating_history("WILD", 0.03)
        + make_alternating_history("SHORT", 0.02, days=59)
    )
    assert collect_sorted_tuples(run("ticker_beta", stock_prices=prices)) == [
        ("CALM", 60, approx(0.5), approx(0)),
        ("WILD", 60, approx(1.5), approx(0)),
    ]


ALTERNATING_RETURN_INPUTS = {
    "stock_prices": [
        *make_alternating_history("A", 0.01),
        *make_alternating_history("B", 0.03),
        *make_alternating_history("C", 0.02),
        *make_alternating_history("OPPOSITE", -0.02),
        *make_alternating_history("SHORT", 0.02, days=59),
        *make_alternating_history("FLAT", 0),
    ],
    "watchlist": [
        *((1, ticker) for ticker in ("A", "B", "OPPOSITE", "SHORT", "FLAT")),
        *((2, ticker) for ticker in ("A", "B", "B")),
        *((3, ticker) for ticker in ("B", "C")),
    ],
}


def test_correlations_require_shared_watchlist_sixty_days_and_nonzero_variance(run):
    assert collect_sorted_tuples(
        run("watchlist_correlations", **ALTERNATING_RETURN_INPUTS)
    ) == [
        ("A", "B", 2, 60, approx(1)),
        ("A", "OPPOSITE", 1, 60, approx(-1)),
        ("B", "C", 1, 60, approx(1)),
        ("B", "OPPOSITE", 1, 60, approx(-1)),
    ]


def test_comovement_clusters_are_transitive_across_watchlists(run, either_size):
    assert collect_sorted_tuples(
        run("comovement_clusters", **ALTERNATING_RETURN_INPUTS)
    ) == [
        *((ticker, "A", 3) for ticker in "ABC"),
        *((ticker, ticker, 1) for ticker in ("FLAT", "OPPOSITE", "SHORT")),
    ]


def test_history_assigns_row_numbers_after_applying_corrections(run):
    prices = [
        *make_price_history([1.0, None]),
        make_price_row("AAA", MONDAY, 9.0, run_ts=evening_of(TUESDAY)),
    ]
    assert collect_sorted_tuples(run("numbered_history", stock_prices=prices)) == [
        ("AAA", MONDAY, 9, 1),
        ("AAA", TUESDAY, None, 2),
    ]


def test_highest_volume_days_breaks_ties_by_earliest_date(run):
    prices = make_price_history([1.0] * 5, volumes=[None, 5, 9, 5, 5])
    assert collect_sorted_tuples(
        run("highest_volume_days", stock_prices=prices), "rank", "trade_date"
    ) == [
        (1, session(2)),
        (2, session(1)),
        (3, session(3)),
    ]


def test_big_move_streaks_require_absolute_return_above_two_percent(run):
    closes = [50.0, 100.0, 50.0, 100.0, 102.0, 50.0, 100.0, 50.0, 100.0]
    assert collect_sorted_tuples(
        run("big_move_streaks", stock_prices=make_price_history(closes))
    ) == [("AAA", 1, 4, session(5), session(8))]


def test_crossover_is_detected_on_day_after_moving_averages_are_equal(run):
    prices = make_price_history([100.0] * 49 + [90.0, 110.0, 110.0, 110.0])
    assert collect_sorted_tuples(
        run("moving_average_crossovers", stock_prices=prices)
    ) == [("AAA", session(51), "up", 110, 101, 100.2)]


def test_period_candles_ignore_null_prices(run):
    prices = make_price_history([None, 4.0, 9.0, 2.0, None, 7.0])
    assert collect_sorted_tuples(run("period_candles", stock_prices=prices)) == [
        ("AAA", "month", date(2026, 1, 1), 4, 9, 2, 7, 6000, 6),
        ("AAA", "week", MONDAY, 4, 9, 2, 2, 5000, 5),
        ("AAA", "week", session(5), 7, 7, 7, 7, 1000, 1),
    ]


SPLIT_INPUTS = {
    "stock_prices": make_price_history([120.0, 60.0, 20.0, 40.0]),
    "split_notices": [
        (1, "AAA", session(1), 2.0, evening_of(MONDAY)),
        (2, "AAA", session(2), 3.0, evening_of(MONDAY)),
        (3, "AAA", session(3), 0.5, evening_of(MONDAY)),
        (4, "AAA", session(3), None, evening_of(TUESDAY)),
        (5, "AAA", date(2027, 1, 4), 10.0, evening_of(MONDAY)),
    ],
}


def test_prices_are_adjusted_only_for_later_splits_that_took_effect(run):
    result = run("split_adjusted_prices", **SPLIT_INPUTS)
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            result, "trade_date", "close", "volume", "split_factor"
        )
    ] == [
        (20, 6000, 6),
        (20, 3000, 3),
        (20, 1000, 1),
        (40, 1000, 1),
    ]


def test_price_jump_audit_ignores_withdrawn_splits(run):
    result = run("price_jump_audit", **SPLIT_INPUTS)
    assert collect_sorted_tuples(
        result, "trade_date", "price_ratio", "split_ratio", "explained"
    ) == [
        (session(1), 0.5, 2, True),
        (session(2), approx(1 / 3), 3, True),
        (session(3), 2, None, False),
    ]


def test_watchlist_audit_classifies_stale_mistyped_and_unknown_symbols(run):
    prices = [
        make_price_row(ticker, session(n), 1.0)
        for ticker, n in (("OLD", 0), ("WEEK", 1), ("NOW", 6))
    ]
    watchlist = [
        (1, symbol) for symbol in ("OLD", "WEEK", "NOW", " now", "ＮＯＷ", "NEVER")
    ]
    assert collect_sorted_tuples(
        run("watchlist_audit", stock_prices=prices, watchlist=watchlist)
    ) == [
        (" now", 1, "mistyped", None, "NOW"),
        ("NEVER", 1, "unknown", None, None),
        ("OLD", 1, "stale", MONDAY, None),
        ("ＮＯＷ", 1, "mistyped", None, "NOW"),
    ]


def test_feed_conflicts_only_include_bars_fetched_after_market_close(run):
    bars = [
        make_vendor_bar(1, "AAA", MONDAY, 5.0),
        make_vendor_bar(2, "AAA", MONDAY, 5.0, close=6.0),
        make_vendor_bar(3, "BBB", MONDAY, 5.0),
        make_vendor_bar(4, "BBB", MONDAY, 4.0, fetched_at=utc("2026-01-05T20:59")),
    ]
    assert collect_sorted_tuples(run("feed_disagreements", vendor_bars=bars)) == [
        ("AAA", MONDAY, 2, 5, 6, 5, 5, evening_of(MONDAY))
    ]


def test_trade_range_audit_checks_market_hours_trades_against_bar_with_tolerance(run):
    ticks = [
        make_tick(1, "2026-01-05T15:00", 100.05),
        make_tick(2, "2026-01-05T23:00", 500.0),
        make_tick(3, "2026-01-06T15:00", 100.2),
        make_tick(4, "2026-01-07T15:00", 100.0),
    ]
    result = run(
        "trade_range_audit",
        stock_prices=make_price_history([100.0, 100.0]),
        trade_ticks=ticks,
    )
    assert collect_sorted_tuples(result, "trade_date", "traded_high", "verdict") == [
        (MONDAY, 100.05, "inside"),
        (TUESDAY, 100.2, "outside"),
        (session(2), 100, "no_range"),
    ]


def test_screener_as_of_excludes_later_corrections_and_bars(run):
    as_of_ts = evening_of(session(51))
    late_load_overrides = {"run_ts": evening_of(session(60))}
    prices = [
        *make_breakout_history("CORRECTED", 110.0, later=[50.0]),
        make_price_row("CORRECTED", session(51), 90.0, **late_load_overrides),
        *(
            row | late_load_overrides
            for row in make_breakout_history("BACKFILLED", 120.0)
        ),
    ]
    expected_returns = [approx(0.1)] * 3
    assert collect_sorted_tuples(
        run("screener_as_of", {"instant": as_of_ts}, stock_prices=prices)
    ) == [("CORRECTED", session(51), 110, *expected_returns, 0, 1000, approx(1.1), 1)]


def make_late_bar_data():
    """Build 54 bars closing at 100, except for a late-arriving second-to-last bar at 200."""
    prices = make_price_history([100.0] * 52 + [200.0, 100.0])
    prices[52]["run_ts"] = evening_of(session(70))
    return prices


def test_lookback_refresh_restarts_windows_and_preserves_previous_closes(run):
    params = {"earlier_refreshes": [evening_of(session(60))]}
    result = run("refresh_models_lookback", params, stock_prices=make_late_bar_data())
    result = collect_sorted_tuples(
        result, "trade_date", "in_mart", "daily_return", "ma_50", "prev_close"
    )
    # The 50-day lookback from session 53 starts at session 17, so it covers 37 bars.
    assert result[16:19] + result[51:] == [
        (session(16), False, 0, 100, None),
        (session(17), False, None, 100, None),
        (session(18), False, 0, 100, None),
        (session(51), True, 0, 100, 100),
        (session(52), True, 1, approx(3700 / 36), 100),
        (session(53), True, -0.5, approx(3800 / 37), 100),
    ]


def test_features_drift_audit_counts_stale_closes_missing_rows_and_rank_mismatches(run):
    # THIN only reaches 52 bars once its last bar arrives, and never has 52 within 120 days.
    sparse_prices = [
        make_price_row("THIN", session(n), 100.0) for n in range(-202, 53, 5)
    ]
    sparse_prices.append(
        make_price_row("THIN", session(53), 150.0, run_ts=evening_of(session(70)))
    )
    params = {"last_refresh": evening_of(session(60))}
    result = run(
        "features_drift_audit",
        params,
        stock_prices=make_late_bar_data() + sparse_prices,
    )
    assert collect_sorted_tuples(result) == [
        (session(51), 1, 0, 0, 0, 0, 0, 0),
        (session(52), 1, 0, 0, 0, 0, 0, 0),
        (session(53), 2, 1, 1, 0, 0, 0, 1),
    ]


SINGLE_LOAD_INPUTS = {
    "stock_prices": [make_price_row("AAA", MONDAY, 100.0)] * 2,
    "vendor_bars": [make_vendor_bar(1, "AAA", TUESDAY, 80.0, open=64.0)],
    "watchlist": [(1, "AAA")],
    "load_runs": [(1, evening_of(TUESDAY), "schedule", None)],
}


def test_control_totals_include_newly_loaded_date(run):
    totals = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(run("load_to_reports", **SINGLE_LOAD_INPUTS))
    }
    expected = {
        ("top_daily_gainers", "returns"): (1, 1, 25, TUESDAY),
        ("numbered_history", "row_num"): (2, 2, 1 + 2, TUESDAY),
        ("highest_volume_days", "volume"): (2, 2, 1000 + 80, TUESDAY),
        ("drawdown", "drawdown"): (2, 2, 20, TUESDAY),
        ("monthly_returns", "monthly_return"): (1, 1, approx(0.2), None),
        ("volume_spike_percentiles", "median"): (1, 0, 0, None),
        ("down_streaks", "streak_length"): (0, 0, 0, None),
    }
    assert {key: totals[key] for key in expected} == expected


def test_published_tables_keep_raw_duplicates_and_include_new_date_after_load(run):
    monday_rows = [
        ("analytics.fact_stock_daily", MONDAY, 1, 1, 100, 1000),
        ("analytics.stock_daily_metrics", MONDAY, 1, 1, 100, 100),
        ("analytics.stock_prices", MONDAY, 2, 1, 200, 2000),
    ]
    tuesday_rows = [
        (row[0], TUESDAY, 1, 1, 80, value)
        for row, value in zip(monday_rows, (80, 90, 80))
    ]
    expected = [("before", *row) for row in monday_rows] + [
        ("after", *row) for row in monday_rows + tuesday_rows
    ]
    assert collect_sorted_tuples(
        run("publish_warehouse", **SINGLE_LOAD_INPUTS)
    ) == sorted(expected)
