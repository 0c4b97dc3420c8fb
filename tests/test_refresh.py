import pytest
from pyspark.sql import functions as F

from barhouse.operators import models
from barhouse.operators.dedupe import current_bars, loaded_before
from barhouse.plans import builds, lookback, refresh
from barhouse.plans.warehouse import Warehouse
from barhouse.sources.backlog import ChangeLog
from barhouse.sources.inputs import Inputs
from barhouse.sources.snapshot import Snapshot
from tests.markets import MARKET, assert_matches_full_rebuild, list_model_files
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_column,
    list_data_files,
    make_df,
    make_price_history,
    make_price_row,
    session,
    stop,
    collect_sorted_tuples,
    utc,
)


def test_refresh_appends_new_day_and_is_idempotent(built):
    files_before = list_model_files(built)
    built.prices.upsert(
        make_df(
            make_price_row(ticker, session(260), 120.0)
            for ticker in ("DAILY", "THIN", "YOUNG")
        )
    )
    assert refresh.refresh_models(built).count() == 3
    assert_matches_full_rebuild(built)

    files_after = list_model_files(built)
    assert files_before < files_after
    assert refresh.refresh_models(built).isEmpty()
    assert list_model_files(built) == files_after


def test_late_arriving_bar_updates_later_features_and_other_ticker_ranks(
    built, either_size
):
    unaffected_files = {
        path for path in list_model_files(built) if path.parent.name < "month=202605"
    }
    built.prices.upsert(make_df([make_price_row("GAPPED", session(100), 500.0)]))
    refresh.refresh_models(built)
    assert_matches_full_rebuild(built)
    assert unaffected_files < list_model_files(built)


def get_rewritten_months(table, files_before):
    return sorted(
        {path.parent.name[-6:] for path in files_before ^ list_data_files(table.path)}
    )


def test_historical_corrections_rewrite_only_affected_months(built, either_size):
    files_before = list_data_files(built.mart.path)
    changes = [make_price_row("DAILY", session(n), 500.0) for n in (5, 260)]
    refresh.refresh_models(built, make_df(changes), corrections=True)
    assert_matches_full_rebuild(built)
    assert get_rewritten_months(built.mart, files_before) == ["202603", "202701"]


def test_correction_without_feature_changes_does_not_rewrite_mart(built):
    files_before = list_data_files(built.mart.path)
    assert (
        refresh.refresh_models(
            built, make_df([MARKET[100] | {"open": 1.0}]), True
        ).count()
        == 1
    )
    assert get_rewritten_months(built.mart, files_before) == []


@pytest.mark.parametrize(
    "changes",
    [
        [("THIN", 8, 500.0)],
        [
            ("DAILY", 60, None),
            ("DAILY", 61, None),
            ("DAILY", 70, None),
            ("DAILY", 200, 0.0),
        ],
        [("YOUNG", 230, 1.0), ("BRIEF", 95, 1.0), ("BRIEF", 89, 500.0)],
    ],
    ids=["thin ticker", "null closes", "young tickers"],
)
def test_mart_matches_full_rebuild_after_applying_and_reverting_changes(built, changes):
    for revert in (False, True):
        rows = [
            make_price_row(ticker, session(n), 100.0 if revert else close)
            for ticker, n, close in changes
        ]
        refresh.refresh_fact(built, make_df(rows), corrections=True)
        refresh.refresh_mart(built)
        assert_same_rows(
            built.mart.read(), models.mart_stock_features(built.fact.read())
        )


def test_deletes_propagate_to_downstream_models(built):
    built.fact.apply(make_df([MARKET[100]]).withColumn("action", F.lit("delete")))
    refresh.refresh_models(built)
    assert_matches_full_rebuild(built)


@pytest.mark.parametrize("strict", [False, True])
def test_refresh_with_new_late_and_corrected_bars_matches_full_rebuild(
    spark, tmp_path, messy_data, strict
):
    warehouse = Warehouse(spark, str(tmp_path), strict)
    prices_df = Inputs(spark, messy_data).prices
    cutoff = utc("2026-06-29T00:00")
    warehouse.prices.replace(loaded_before(prices_df, cutoff))
    refresh.refresh_models(warehouse)

    incoming_df = current_bars(prices_df.filter(F.col("run_ts") >= cutoff))
    warehouse.prices.upsert(
        incoming_df.union(
            make_df([make_price_row("SILENT", session(100), 0.0, run_ts=cutoff)])
        )
    )
    refresh.refresh_models(warehouse, corrections=True)
    assert_same_rows(
        warehouse.fact.read(), current_bars(warehouse.prices.read()).drop("run_ts")
    )
    assert_matches_full_rebuild(warehouse)


def test_corrections_are_opt_in_and_can_delete_mart_rows(built):
    initial_row_count = built.mart.read().count()
    correction_df = make_df(
        [make_price_row("DAILY", session(120), None, run_ts=utc("2030-01-01T00:00"))]
    )
    assert refresh.refresh_models(built, correction_df).isEmpty()

    changes_df = refresh.refresh_models(built, correction_df, corrections=True)
    assert collect_sorted_tuples(changes_df, "action", "close") == [("update", None)]
    assert built.mart.read().count() == initial_row_count - 3
    assert_matches_full_rebuild(built)
    assert refresh.refresh_models(built, correction_df, corrections=True).isEmpty()


def test_correction_skipped_by_default_refresh_can_be_applied_later(built):
    for close in (1.0, 2.0):
        built.prices.upsert(make_df([make_price_row("DAILY", session(120), close)]))
        assert refresh.refresh_fact(built).isEmpty()
        assert collect_sorted_tuples(
            refresh.refresh_fact(built, corrections=True), "close"
        ) == [(close,)]


@pytest.mark.parametrize(
    "step", [(refresh, "merge_metrics"), (Snapshot, "replace"), (ChangeLog, "clear")]
)
def test_interrupted_refresh_recovers_on_next_run(built, monkeypatch, step):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(*step, stop)
        refresh.refresh_models(
            built, make_df([make_price_row("THIN", session(1), 1.0)])
        )
    refresh.refresh_models(built, make_df([]))
    assert built.fact.read().count() == len(MARKET) + 1
    assert_matches_full_rebuild(built)


def test_refresh_fully_rebuilds_empty_models(built):
    for table in (built.metrics, built.mart):
        table.replace(table.read().limit(0))
    refresh.refresh_models(built)
    assert_matches_full_rebuild(built)


def test_exact_refresh_repairs_lookback_refresh_drift(built):
    def count_mismatches():
        audit_df = lookback.audit_metrics(built)
        return audit_df.agg(F.sum("wrong_returns"), F.sum("wrong_ma_50")).first()

    lookback.refresh_metrics(built)
    assert all(count_mismatches())
    refresh.refresh_metrics(built)
    assert not any(count_mismatches())


def test_lookback_refresh_preserves_stored_previous_close(warehouse):
    bars = make_price_history([100.0 + n for n in range(60)])
    refresh.refresh_models(warehouse, make_df(bars[:58] + bars[59:]))
    refresh.refresh_fact(warehouse, make_df(bars))
    lookback.refresh_mart(warehouse)
    assert collect_column(warehouse.mart.read(), "prev_close")[-2:] == [157, 157]
    assert collect_column(warehouse.mart.read(), "daily_return")[-1] == pytest.approx(
        1 / 158
    )


def test_only_chained_lookback_populates_empty_mart(warehouse):
    builds.build_fact(
        warehouse, make_df(make_price_history([100.0 + n for n in range(52)]))
    )
    lookback.refresh_mart(warehouse, lookback.STANDALONE_LOOKBACK)
    assert warehouse.mart.read().isEmpty()
    lookback.refresh_mart(warehouse, lookback.CHAINED_LOOKBACK)
    assert warehouse.mart.read().count() == 1
