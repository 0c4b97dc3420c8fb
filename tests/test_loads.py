import math
from datetime import date
from pathlib import Path

import pytest

from barhouse.plans import builds, evening, loads, refresh, upkeep
from barhouse.plans.warehouse import Warehouse
from barhouse.schemas import MARKET_HOLIDAYS, VENDOR_BARS, VENDOR_FRAMES
from barhouse.schemas import WATCHLIST as LISTS
from barhouse.sources.inputs import Inputs
from barhouse.sources.partitions import PartitionStore
from barhouse.streaming.prices import ingest_vendor_bars
from barhouse.streaming.tables import LiveWarehouse
from tests.support import (
    Stopped,
    list_data_files,
    evening_of,
    make_df,
    make_price_history,
    make_price_row,
    session,
    stop,
    collect_sorted_tuples,
    utc,
    make_vendor_bar,
    write_inputs,
)

STORED_DAY = date(2026, 1, 30)
NEW_DAY = date(2026, 2, 2)
RUNS = [
    (1, utc("2026-02-02T22:00"), "schedule", None),
    (2, utc("2026-02-03T12:00"), "backfill", STORED_DAY),
]
BARS = [
    make_vendor_bar(1, "AAA", NEW_DAY, 5.0),
    make_vendor_bar(2, "AAA", NEW_DAY, 6.9),
    make_vendor_bar(3, "AAA", NEW_DAY, math.nan),
    make_vendor_bar(4, "BROKEN", NEW_DAY, 1.0),
    make_vendor_bar(5, "BROKEN", NEW_DAY, 1.0, low=None),
    make_vendor_bar(6, "EMPTY", NEW_DAY, None),
    make_vendor_bar(7, "ABSENT", date(2026, 1, 29), 1.0),
    make_vendor_bar(8, "UNLISTED", NEW_DAY, 1.0),
    make_vendor_bar(9, "AAA", STORED_DAY, 2.0, run_id=2),
]
WATCHLIST = [(1, ticker) for ticker in ("AAA", "AAA", "BROKEN", "EMPTY", "ABSENT")]


def make_inputs(spark, folder, bars, runs=RUNS):
    write_inputs(folder, vendor_bars=bars, load_runs=runs, watchlist=WATCHLIST)
    return Inputs(spark, str(folder))


@pytest.fixture
def inputs(spark, tmp_path, warehouse):
    warehouse.prices.replace(make_df([make_price_row("AAA", STORED_DAY, 1.0)] * 2))
    return make_inputs(spark, tmp_path / "in", BARS * 2)


def read_stored_prices(warehouse):
    return collect_sorted_tuples(
        warehouse.prices.read(), "trade_date", "close", "volume"
    )


def test_daily_load_writes_prices_rejects_and_skipped_tickers_idempotently(
    warehouse, inputs
):
    loads.daily_load(warehouse, inputs, 1)
    assert read_stored_prices(warehouse) == [
        (STORED_DAY, 1, 1000),
        (STORED_DAY, 1, 1000),
        (NEW_DAY, 6.9, 6),
    ]
    assert collect_sorted_tuples(
        warehouse.rejected_bars.read(), "bar_id", "bad_fields"
    ) == [(5, "low")]
    skipped = collect_sorted_tuples(
        warehouse.skipped_tickers.read(), "ticker", "reason"
    )
    assert skipped == [("ABSENT", "no_data"), ("EMPTY", "empty")]

    files_before = list_data_files(warehouse.root)
    loads.daily_load(warehouse, inputs, 1)
    assert list_data_files(warehouse.root) == files_before


def test_late_arriving_file_removes_ticker_from_skipped_report(
    spark, tmp_path, warehouse, inputs
):
    loads.daily_load(warehouse, inputs, 1)
    late_inputs = make_inputs(
        spark, tmp_path / "later", [*BARS, make_vendor_bar(10, "ABSENT", NEW_DAY, 3.0)]
    )
    loads.daily_load(warehouse, late_inputs, 1)
    assert collect_sorted_tuples(warehouse.skipped_tickers.read(), "ticker") == [
        ("EMPTY",)
    ]


@pytest.mark.parametrize("one_by_one", [True, False])
def test_runs_with_same_start_time_keep_separate_reports(
    spark, tmp_path, warehouse, one_by_one
):
    runs = [(run_id, evening_of(NEW_DAY), "manual") for run_id in (1, 2)]
    tickers_by_run = {1: ("BROKEN", "EMPTY", "ABSENT"), 2: ("AAA", "BROKEN", "EMPTY")}
    bars = [
        make_vendor_bar(10 * run_id + n, ticker, NEW_DAY, 1.0, run_id=run_id)
        for run_id, tickers in tickers_by_run.items()
        for n, ticker in enumerate(tickers)
    ]
    inputs = make_inputs(spark, tmp_path / "in", bars, runs)
    if one_by_one:
        loads.daily_load(warehouse, inputs, 1)
        loads.daily_load(warehouse, inputs, 2)
    else:
        loads.catch_up(warehouse, inputs)
    report = warehouse.skipped_tickers
    assert collect_sorted_tuples(report.read(), "run_id", "ticker") == [
        (1, "AAA"),
        (2, "ABSENT"),
    ]

    files_before = list_data_files(warehouse.root)
    loads.daily_load(warehouse, inputs, 1)
    assert list_data_files(warehouse.root) == files_before


def get_changed_partitions(table, files_before):
    return {path.parent.name for path in files_before ^ list_data_files(table.path)}


def test_backfill_rewrites_only_target_day_partition(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "daily"), grain="day")
    warehouse.prices.replace(make_df(make_price_history([1.0] * 3, start=17)))
    files_before = list_data_files(warehouse.prices.path)
    inputs = make_inputs(spark, tmp_path / "in", BARS)
    loads.backfill_date(warehouse, inputs, STORED_DAY, evening_of(NEW_DAY))
    assert [close for _, close, _ in read_stored_prices(warehouse)] == [1, 1, 2]
    assert get_changed_partitions(warehouse.prices, files_before) == {"day=20260130"}


def test_micro_batch_rewrites_only_changed_day_partitions(spark, tmp_path):
    warehouse = LiveWarehouse(spark, str(tmp_path), grain="day")
    watchlist = make_df(WATCHLIST, LISTS)
    bars = [make_vendor_bar(n, "AAA", session(n), 1.0) for n in range(3)]
    ingest_vendor_bars(warehouse, watchlist, make_df(bars, VENDOR_BARS))
    files_before = list_data_files(warehouse.prices.path)
    second_batch = [bars[0], make_vendor_bar(9, "AAA", session(1), 2.0)]
    ingest_vendor_bars(warehouse, watchlist, make_df(second_batch, VENDOR_BARS))
    assert [close for _, close, _ in read_stored_prices(warehouse)] == [1, 2, 1]
    assert get_changed_partitions(warehouse.prices, files_before) == {"day=20260106"}


def test_reconciliation_counts_distinct_tickers_and_records_exceptions(
    spark, tmp_path, warehouse
):
    tickers = (
        "AAA",
        "BROKEN",
        "EMPTY",
        "ABSENT",
        "LOST",
        "REVISED",
        "ALTERED",
        "",
        None,
    )
    bars = [
        *BARS,
        *(
            make_vendor_bar(20 + n, ticker, NEW_DAY, 1.0)
            for n, ticker in enumerate(tickers[4:7])
        ),
    ]
    prices = [
        make_price_row("AAA", NEW_DAY, 6.9, volume=6),
        make_price_row("REVISED", NEW_DAY, 2.0, run_ts=utc("2026-03-01T00:00")),
        make_price_row("ALTERED", NEW_DAY, 1.0, volume=None),
    ]
    watchlist_rows = [(1, ticker) for ticker in tickers * 2]
    input_dir = write_inputs(
        tmp_path / "in", vendor_bars=bars * 2, load_runs=RUNS, watchlist=watchlist_rows
    )
    assert collect_sorted_tuples(
        loads.reconcile_loads(warehouse, Inputs(spark, input_dir), make_df(prices))
    ) == [
        (1, NEW_DAY, 3, 1, 1, 1, 1, 1),
        (2, STORED_DAY, 7, 0, 1, 0, 0, 0),
    ]
    assert collect_sorted_tuples(
        warehouse.load_exceptions.read(), "run_id", "ticker", "outcome"
    ) == [
        (1, "ALTERED", "differing"),
        (1, "LOST", "missing"),
        (2, "AAA", "missing"),
    ]


def test_purge_skips_later_partitions_without_duplicates(warehouse, inputs):
    warehouse.prices.upsert(make_df([make_price_row("AAA", NEW_DAY, 1.0)]))
    files_before = list_data_files(warehouse.prices.path)
    upkeep.purge_duplicates(warehouse)
    assert get_changed_partitions(warehouse.prices, files_before) == {"month=202601"}


def test_daily_load_raises_on_unknown_run_id(warehouse, inputs):
    with pytest.raises(ValueError, match="no load run"):
        loads.daily_load(warehouse, inputs, 404)


def test_quarantine_write_failure_aborts_load_before_prices_change(warehouse, inputs):
    Path(warehouse.root, "quarantine").write_text("a file where a folder should be")
    with pytest.raises(Exception, match="quarantine"):
        loads.daily_load(warehouse, inputs, 1)
    assert warehouse.prices.latest() == STORED_DAY


def test_backfill_overwrites_newer_rows_and_is_idempotent(warehouse, inputs):
    loaded_at = utc("2020-01-01T00:00")
    loads.backfill_date(warehouse, inputs, STORED_DAY, loaded_at)
    assert collect_sorted_tuples(warehouse.prices.read(), "close", "run_ts") == [
        (2, loaded_at)
    ]
    files_before = list_data_files(warehouse.root)
    loads.backfill_date(warehouse, inputs, STORED_DAY, loaded_at)
    assert list_data_files(warehouse.root) == files_before


def test_catch_up_recovers_from_failure_between_partition_writes(
    warehouse, inputs, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PartitionStore, "append", stop)
        loads.catch_up(warehouse, inputs)
    assert read_stored_prices(warehouse) == [(STORED_DAY, 2, 2)]

    loads.catch_up(warehouse, inputs)
    assert read_stored_prices(warehouse) == [(STORED_DAY, 2, 2), (NEW_DAY, 6.9, 6)]
    files_before = list_data_files(warehouse.prices.path)
    loads.catch_up(warehouse, inputs)
    assert list_data_files(warehouse.prices.path) == files_before


def test_purge_duplicates_is_idempotent(warehouse, inputs):
    upkeep.purge_duplicates(warehouse)
    assert read_stored_prices(warehouse) == [(STORED_DAY, 1, 1000)]
    files_before = list_data_files(warehouse.root)
    upkeep.purge_duplicates(warehouse)
    assert list_data_files(warehouse.root) == files_before


def test_fill_gaps_uses_only_final_bars_and_is_idempotent(warehouse):
    warehouse.prices.replace(
        make_df([make_price_row("AAA", session(n), 1.0) for n in (0, 3)])
    )
    pre_close_bar = make_vendor_bar(
        2, "AAA", session(2), 9.0, fetched_at=utc("2026-01-07T20:59")
    )
    bars = make_df(
        [pre_close_bar, *(make_vendor_bar(n, "AAA", session(n), 5.0) for n in (0, 1))],
        VENDOR_BARS,
    )
    holidays = make_df([], MARKET_HOLIDAYS)

    first_result = upkeep.fill_gaps(warehouse, bars, holidays)
    assert collect_sorted_tuples(first_result, "trade_date", "filled") == [
        (session(1), True),
        (session(2), False),
    ]
    second_result = upkeep.fill_gaps(warehouse, bars, holidays)
    assert collect_sorted_tuples(second_result, "trade_date", "filled") == [
        (session(2), False)
    ]
    assert [close for _, close, _ in read_stored_prices(warehouse)] == [1, 5, 1]


def test_restate_history_quarantines_invalid_records_and_is_idempotent(
    warehouse, inputs
):
    valid_bar_json = '{"Open": 4, "High": 4, "Low": 4, "Close": 4, "Volume": 4.5}'
    # Synthetic payloads; the last one is intentionally truncated.
    payloads = [
        f'{{"AAA": {valid_bar_json}}}',
        '{"AAA": {"Close": 8}}',
        '{"AAA": {"Clo',
    ]
    rows = [
        (n, STORED_DAY, evening_of(NEW_DAY), payload)
        for n, payload in enumerate(payloads)
    ]
    upkeep.restate_history(warehouse, make_df(rows, VENDOR_FRAMES))
    assert read_stored_prices(warehouse) == [(STORED_DAY, 4, 4)]
    assert collect_sorted_tuples(warehouse.rejected_frame_bars.read(), "frame_id") == [
        (1,)
    ]
    assert collect_sorted_tuples(warehouse.rejected_frames.read(), "frame_id") == [(2,)]

    files_before = list_data_files(warehouse.root)
    upkeep.restate_history(warehouse, make_df(rows, VENDOR_FRAMES))
    assert list_data_files(warehouse.root) == files_before


def test_evening_job_recovers_from_failure_before_each_step(
    spark, tmp_path, warehouse, monkeypatch
):
    today = session(52)
    warehouse.prices.replace(
        make_df(make_price_history([100.0 + n for n in range(52)], volumes=[0] * 52))
    )
    builds.build_models(warehouse)
    runs = [(1, evening_of(today), "schedule")]
    inputs = make_inputs(
        spark, tmp_path / "in", [make_vendor_bar(1, "AAA", today, 200.0)], runs
    )
    for step in [
        (refresh, "refresh_fact"),
        (refresh, "merge_mart"),
        (evening, "check_mart"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(*step, stop)
            evening.run_evening(warehouse, inputs, 1, today)

    screener_df = evening.run_evening(warehouse, inputs, 1, today)
    assert collect_sorted_tuples(
        screener_df, "trade_date", "close", "failed_checks"
    ) == [(today, 200, 1)]
    assert warehouse.metrics.read().count() == 53
    assert ("volume_check", 1) in collect_sorted_tuples(
        warehouse.quality_reports.read(), "test_name", "failures"
    )
