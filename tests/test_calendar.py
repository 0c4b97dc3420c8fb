from datetime import date, timedelta

from barhouse.operators import calendar
from barhouse.schemas import LOAD_RUNS, MARKET_HOLIDAYS
from tests.support import (
    collect_column,
    make_df,
    make_price_row,
    collect_sorted_tuples,
    utc,
)


def holidays(*days):
    return make_df([(day, None) for day in days], MARKET_HOLIDAYS)


def get_target_dates(run_timestamps, holidays_df):
    runs_df = make_df(
        [(run_id, utc(ts), "manual") for run_id, ts in enumerate(run_timestamps)],
        LOAD_RUNS,
    )
    return collect_column(
        calendar.last_completed_session(runs_df, holidays_df), "target_date", "run_id"
    )


def test_session_completes_at_new_york_market_close():
    cases = {
        "2025-12-24T20:59:59.999999": date(2025, 12, 23),
        "2025-12-24T21:00": date(2025, 12, 24),
        "2025-12-25T22:00": date(2025, 12, 24),
        "2025-12-27T02:00": date(2025, 12, 26),
        "2026-03-06T20:30": date(2026, 3, 5),
        "2026-03-09T20:30": date(2026, 3, 9),
    }
    christmas = date(2025, 12, 25)
    assert get_target_dates(cases, holidays(christmas, christmas)) == list(
        cases.values()
    )


def test_target_date_is_null_when_market_closure_exceeds_lookback():
    holidays_df = holidays(*(date(2026, 1, 5) + timedelta(days=n) for n in range(10)))
    assert get_target_dates(["2026-01-09T22:00", "2026-01-10T22:00"], holidays_df) == [
        date(2026, 1, 2),
        None,
    ]


def test_non_trading_day_rows_extend_date_range_without_splitting_gaps():
    saturday, thursday, holiday, wednesday = (
        date(2026, 1, day) for day in (10, 15, 19, 21)
    )
    prices_df = make_df(
        [
            make_price_row("AAA", day, None)
            for day in (saturday, thursday, holiday, wednesday)
        ]
    )
    assert collect_sorted_tuples(
        calendar.find_session_gaps(prices_df, holidays(holiday))
    ) == [
        ("AAA", date(2026, 1, 12), date(2026, 1, 14), 3),
        ("AAA", date(2026, 1, 16), date(2026, 1, 20), 2),
    ]


def test_coverage_reports_missing_duplicate_and_late_loads():
    friday, saturday, monday, tuesday = (date(2026, 1, day) for day in (9, 10, 12, 13))
    prices = [
        make_price_row("AAA", friday, 1.0, run_ts=utc("2026-01-10T04:59")),
        make_price_row("AAA", friday, 1.0, run_ts=utc("2026-02-01T00:00")),
        make_price_row("AAA", saturday, 1.0),
        make_price_row("AAA", tuesday, 1.0, run_ts=utc("2026-01-14T05:00")),
    ]
    assert collect_sorted_tuples(
        calendar.session_coverage(make_df(prices), holidays())
    ) == [
        (friday, True, 2, 1, 0),
        (saturday, False, 1, 1, 0),
        (monday, True, 0, 0, 0),
        (tuesday, True, 1, 1, 1),
    ]
