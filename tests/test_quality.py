from datetime import date

import pytest

from barhouse.operators import quality
from barhouse.operators.revisions import price_revision_history, prices_as_of
from barhouse.plans import upkeep
from barhouse.queries.catalog import QUERIES
from barhouse.schemas import MARKET_HOLIDAYS, MART
from tests.support import MONDAY, make_df, make_price_row, collect_sorted_tuples, utc

FRIDAY = date(2026, 1, 16)


def make_mart_row(ticker, **overrides):
    return {
        "ticker": ticker,
        "trade_date": FRIDAY,
        "close": 1.0,
        "volume": 1,
    } | overrides


def test_quality_report_counts_failures_per_check(warehouse):
    rows = [
        *[make_mart_row("THRICE")] * 3,
        make_mart_row("NO_CLOSE", close=None),
        make_mart_row("NO_DATE", trade_date=None),
        make_mart_row("AT_BOUNDS", return_20d=5.0, return_50d=-1.0, volume=None),
        make_mart_row("BEYOND_BOTH", return_20d=5.01, return_50d=10.01),
        make_mart_row("UNTRADED", volume=0),
    ]
    warehouse.mart.replace(make_df(rows, MART))
    assert collect_sorted_tuples(
        quality.quality_report(warehouse.mart.read(), FRIDAY)
    ) == [
        ("data_is_up_to_date", 0, "PASS"),
        ("duplicate_check", 1, "FAIL"),
        ("null_check", 2, "FAIL"),
        ("valid_values", 1, "FAIL"),
        ("volume_check", 1, "FAIL"),
    ]


@pytest.mark.parametrize(
    ("name", "damaged", "failures"),
    [
        ("duplicate_check", [make_mart_row("AAA")] * 3 + [make_mart_row("BBB")] * 2, 2),
        (
            "null_check",
            [
                make_mart_row("AAA") | {column: None}
                for column in ("ticker", "trade_date", "close")
            ],
            3,
        ),
        (
            "valid_values",
            [
                make_mart_row("AAA", return_20d=-1.1),
                make_mart_row("BBB", return_50d=11.0),
            ],
            2,
        ),
        (
            "volume_check",
            [make_mart_row("AAA", volume=0), make_mart_row("BBB", volume=-1)],
            2,
        ),
        ("data_is_up_to_date", [make_mart_row("AAA", trade_date=date(2026, 1, 12))], 1),
    ],
)
def test_check_passes_on_valid_mart_and_fails_on_invalid_mart(
    warehouse, name, damaged, failures
):
    query_kwargs = {"today": FRIDAY} if name == "data_is_up_to_date" else {}
    for rows, expected in (
        ([make_mart_row("AAA"), make_mart_row("BBB")], 0),
        (damaged, failures),
    ):
        warehouse.mart.replace(make_df(rows, MART))
        result = QUERIES[name](
            warehouse.spark, None, warehouse=warehouse.root, **query_kwargs
        )
        assert collect_sorted_tuples(result) == [(name, expected)]


@pytest.mark.parametrize(("day", "failures"), [(19, 0), (20, 1)])
def test_freshness_counts_calendar_days(day, failures):
    report = quality.quality_report(
        make_df([make_mart_row("AAA")], MART), date(2026, 1, day)
    )
    assert (
        dict(collect_sorted_tuples(report, "test_name", "failures"))[
            "data_is_up_to_date"
        ]
        == failures
    )


def test_invalid_prices_are_quarantined_with_failed_check_names(warehouse):
    prices = [
        make_price_row("GOOD", MONDAY, 1.0),
        *[make_price_row("TWICE", MONDAY, 1.0)] * 2,
        make_price_row("BAD", MONDAY, 1.0, open=None, high=0.0),
        make_price_row("SHUT", FRIDAY, 1.0, volume=-1),
    ]
    holidays = make_df([(FRIDAY, None)] * 2, MARKET_HOLIDAYS)
    upkeep.check_prices(warehouse, make_df(prices), holidays, FRIDAY)
    quarantined = warehouse.failed_prices.read().collect()
    assert sorted(
        (row.ticker, row.copies, row.failed_tests) for row in quarantined
    ) == [
        ("BAD", 1, ["null_check", "price_check", "range_check"]),
        ("SHUT", 1, ["volume_check", "calendar_check"]),
        ("TWICE", 2, ["duplicate_check"]),
    ]


def test_revision_history_supports_point_in_time_queries():
    closes = {1: 10.0, 2: 10.0, 3: None, 4: 10.0}
    rows = [
        make_price_row("AAA", MONDAY, close, run_ts=utc(f"2026-02-0{day}T00:00"))
        for day, close in closes.items()
    ]
    history_df = price_revision_history(make_df(rows * 2))
    assert collect_sorted_tuples(history_df, "version", "close") == [
        (1, 10),
        (2, None),
        (3, 10),
    ]
    assert prices_as_of(history_df, utc("2026-01-31T23:59")).isEmpty()
    for row in rows:
        assert collect_sorted_tuples(
            prices_as_of(history_df, row["run_ts"]), "close"
        ) == [(row["close"],)]
