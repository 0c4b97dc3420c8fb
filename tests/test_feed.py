import math
from collections import defaultdict

import pytest

from barhouse.functions.validity import is_storable
from barhouse.operators import feed, frames
from barhouse.plans import upkeep
from barhouse.schemas import VENDOR_BARS, VENDOR_FRAMES, WATCHLIST
from barhouse.sources.inputs import Inputs
from tests.support import (
    MONDAY,
    evening_of,
    make_df,
    get_sample_data_dir,
    collect_sorted_tuples,
    make_vendor_bar,
)

# Synthetic payloads, all intentionally malformed.
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "12",
    '"{}"',
    '[{"AAA": {"Open": 1}}]',
    "Service unavailable",
    '{"AAA": {"Open": 1}, "BBB": {"Op',
    '{"AAA": {"Open": 1}',
    '{"AAA": {"Open": 1}} and more',
    '{"AAA": {"Open": 1}}]',
    '{"AAA": {"Open": 1}}, 0]',
    '{"AAA": {"Open": 1}}, {"BBB": {"Open": 1}}',
    '{"AAA": {"Open": 1},}',
    "{'AAA': {'Open': 1}}",
    '{"AAA": {"Open": NaN, "Close": 1}}',
]


def vendor_frames(payloads):
    rows = [
        (frame_id, MONDAY, evening_of(MONDAY), payload)
        for frame_id, payload in enumerate(payloads)
    ]
    return make_df(rows * 2, VENDOR_FRAMES)


def test_malformed_frames_produce_no_bars_and_are_quarantined_once(warehouse):
    frames_df = vendor_frames([*MALFORMED_PAYLOADS, "{}"])
    for _ in range(2):
        assert upkeep.read_frames(warehouse, frames_df).isEmpty()
    quarantined = collect_sorted_tuples(
        warehouse.rejected_frames.read(), "frame_id", "payload"
    )
    assert quarantined == list(enumerate(MALFORMED_PAYLOADS))


def test_parses_only_json_numbers_with_exact_field_names():
    payload = """
        {"A.b": {"Volume": 12345678901234567890123, "Low": "3", "High": true, "Open": 1.5e2,
                 "close": 4, "Extra": {"Close": 5}},
         "": {"Close": -0.1, "Low": [1], "High": {"High": 1}},
         "TEXT": "{\\"Open\\": 1}", "LIST": [{"Open": 1}], "NULL": null, "BARE": {"Open": null}}
    """
    bars_df = frames.unpivot_bars(vendor_frames([payload]))
    assert collect_sorted_tuples(
        bars_df.drop("frame_id", "trade_date", "fetched_at")
    ) == [
        ("", None, None, None, -0.1, None),
        ("A.b", 150.0, None, None, None, 1.2345678901234568e22),
    ]


def test_unpivots_ticker_columns_into_rows():
    bar_type = (
        "struct<Open: double, High: double, Low: double, Close: double, Volume: double>"
    )
    row = (MONDAY, (1.0, 2.0, 0.5, 1.5, 10.0), (math.nan,) * 5, None)
    wide_df = make_df(
        [row],
        f"trade_date date, `BRK.B` {bar_type}, EMPTY {bar_type}, ABSENT {bar_type}",
    )
    assert collect_sorted_tuples(frames.unpivot_ticker_columns(wide_df)) == [
        ("BRK.B", MONDAY, 1, 2, 0.5, 1.5, 10)
    ]


def test_each_bar_is_accepted_or_rejected_exactly_once(warehouse):
    bars = [
        make_vendor_bar(1, "AAA", MONDAY, -0.5),
        make_vendor_bar(2, None, MONDAY, 1.0),
        make_vendor_bar(3, "AAA", MONDAY, math.nan, low=None),
        make_vendor_bar(4, "AAA", MONDAY, 1.0, high=math.inf, volume=None),
    ]
    for _ in range(2):
        upkeep.validate_feed(warehouse, make_df(bars * 2, VENDOR_BARS))
    assert collect_sorted_tuples(warehouse.accepted_bars.read(), "bar_id") == [(1,)]
    assert collect_sorted_tuples(
        warehouse.rejected_bars.read(), "bar_id", "reason", "bad_fields"
    ) == [
        (2, "no_key", ""),
        (3, "empty", "open,high,low,close,volume"),
        (4, "incomplete", "high,volume"),
    ]


def test_reports_all_skipped_tickers_when_runs_span_multiple_pages(either_size):
    run_ids = range(2500)
    value_by_parity = {0: 1.0, 1: None}
    bars_df = make_df(
        [
            make_vendor_bar(n, "AAA", None, value_by_parity[n % 2], run_id=n)
            for n in run_ids
        ],
        VENDOR_BARS,
    )
    watchlist_df = make_df([(1, "AAA"), (2, "AAA"), (1, " "), (1, None)], WATCHLIST)
    expected = [(n, " ", "no_data") for n in run_ids] + [
        (n, "AAA", "empty") for n in run_ids[1::2]
    ]
    assert collect_sorted_tuples(
        feed.skipped_tickers(bars_df, watchlist_df, bars_df.select("run_id"))
    ) == sorted(expected)


def test_estimated_coverage_is_close_to_exact_counts(spark):
    bars_df = Inputs(spark, get_sample_data_dir("sf0.01")).vendor_bars
    keys_by_period = defaultdict(list)
    for fetched_at, *key in collect_sorted_tuples(
        bars_df.filter(is_storable()), "fetched_at", "ticker", "trade_date"
    ):
        for period in (f"{fetched_at:%Y-%m-%d}", f"{fetched_at:%Y-%m}", "all"):
            keys_by_period[period].append(tuple(key))

    estimates = collect_sorted_tuples(feed.approx_feed_coverage(bars_df))
    assert [period for period, *_ in estimates] == sorted(keys_by_period)
    for period, bar_count, ticker_count, ticker_day_count in estimates:
        assert bar_count == len(keys_by_period[period])
        assert ticker_count == pytest.approx(
            len({ticker for ticker, _ in keys_by_period[period]}), rel=0.03
        )
        assert ticker_day_count == pytest.approx(
            len(set(keys_by_period[period])), rel=0.03
        )
