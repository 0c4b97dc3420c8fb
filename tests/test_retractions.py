from datetime import timedelta

import pytest

from barhouse import schemas
from barhouse.plans import builds, refresh, retractions
from barhouse.queries.loads import retract_closed_days
from tests.markets import MARKET, assert_matches_full_rebuild, list_model_files
from tests.support import (
    Stopped,
    assert_same_rows,
    list_data_files,
    make_df,
    make_price_history,
    make_price_row,
    session,
    stop,
    collect_sorted_tuples,
    write_inputs,
)

HOLIDAY = session(228)
SUNDAY = session(235) - timedelta(days=1)


def test_closed_day_retraction_recovers_incrementally_and_is_idempotent(
    built, monkeypatch
):
    holidays_df = make_df([(HOLIDAY, None)] * 2, schemas.MARKET_HOLIDAYS)
    built.prices.upsert(
        make_df(make_price_row(ticker, SUNDAY, 500.0) for ticker in ("DAILY", "ONCE"))
    )
    refresh.refresh_models(built)
    unaffected_files = {
        path for path in list_model_files(built) if path.parent.name < "month=202611"
    }
    for build in ("build_metrics", "build_mart", "build_tails"):
        monkeypatch.setattr(builds, build, lambda *_: pytest.fail("rebuilt"))

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(refresh, "merge_mart", stop)
        retractions.retract_closed_days(built, holidays_df)
    retractions.retract_closed_days(built, holidays_df)
    expected_df = make_df(row for row in MARKET if row["trade_date"] != HOLIDAY)
    assert_same_rows(built.prices.read(), expected_df)
    assert_same_rows(built.fact.read(), expected_df.drop("run_ts"))
    assert_matches_full_rebuild(built)
    assert unaffected_files < list_model_files(built)

    files_before_rerun = list_data_files(built.root)
    retractions.retract_closed_days(built, holidays_df)
    assert list_data_files(built.root) == files_before_rerun


def test_retraction_matches_hand_computed_values(spark, tmp_path):
    saturday = session(5) - timedelta(days=2)
    prices = [
        *make_price_history([100.0] * 51 + [110.0], "STAYS"),
        # Retracting the Saturday bar drops this ticker below the mart's 52-bar minimum.
        *make_price_history([100.0] * 50 + [150.0], "LEAVES", start=1),
        *[make_price_row("LEAVES", saturday, 100.0)] * 2,
    ]
    rows = collect_sorted_tuples(
        retract_closed_days(spark, write_inputs(tmp_path, stock_prices=prices))
    )
    assert [row for row in rows if row[1] in (saturday, session(51))] == [
        ("LEAVES", saturday, 0, *[None] * 7),
        ("LEAVES", session(51), 1, 150, 0.5, 101, None, None, 1, None),
        ("STAYS", session(51), 1, 110, 0.1, 100.2, pytest.approx(0.1), 1000, 2, 2),
    ]
