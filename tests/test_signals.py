"""Tests for computing the latest trading signals from monthly summaries."""

from datetime import date

from pyspark.sql import functions as F

from barhouse.operators.dedupe import current_bars
from barhouse.operators.models import return_rows
from barhouse.operators.summaries import merge_summaries, month_summaries
from barhouse.plans import reports, signals
from barhouse.queries import sql
from barhouse.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    make_df,
    make_price_history,
    make_price_row,
    run_sql,
    get_sample_data_dir,
    session,
    collect_sorted_tuples,
    unreadable_before,
)


def latest(warehouse):
    return reports.run_report(
        warehouse, "trading_signals_latest", reports.ReportDates(date.max)
    )


def make_surge_history(ticker, sessions, **close_overrides):
    """Build a history that closes at 100, then ends with a bar at 110 on twice the volume.

    Pass ``at_<n>=close`` to override the close of any session but the last.
    """
    rows = [
        make_price_row(ticker, session(n), close_overrides.get(f"at_{n}", 100.0))
        for n in sessions[:-1]
    ]
    return [*rows, make_price_row(ticker, session(sessions[-1]), 110.0, volume=2000)]


def test_merged_summary_peaks_match_full_history_peaks(spark, messy_data):
    # Session 20 is the first in February; its previous close is non-null for only one ticker.
    edge_cases = [
        *make_price_history([1.0] * 20 + [9.0], "KNOWN"),
        *make_price_history([1.0] * 19 + [None, 9.0], "UNKNOWN"),
    ]
    bars_df = current_bars(Inputs(spark, messy_data).prices.union(make_df(edge_cases)))
    merged_df = merge_summaries(month_summaries(bars_df), 31).select("ticker", "peak")
    expected_df = (
        return_rows(bars_df).groupBy("ticker").agg(F.max("close").alias("peak"))
    )
    assert_same_rows(merged_df.dropna(), expected_df.dropna())


def test_signals_from_summaries_match_reference_sql(spark, warehouse):
    warehouse.prices.replace(Inputs(spark, get_sample_data_dir("sf0.01")).prices)
    signals.refresh_summaries(warehouse)
    expected = run_sql(
        sql.load_sql("trading_signals_latest"), get_sample_data_dir("sf0.01")
    )
    assert len(expected) > 0
    assert_same_rows(signals.latest_signals(warehouse), expected)


def test_signals_skip_old_partitions_and_drop_corrected_or_deleted_peaks(warehouse):
    rows = [
        *make_surge_history("CORRECTED", range(200), at_5=300.0),
        *make_surge_history("DELETED", range(200), at_30=300.0, at_31=112.0),
        *make_surge_history("THIN", range(1, 200, 2)),
    ]
    warehouse.prices.replace(make_df(rows))
    signals.refresh_summaries(warehouse)
    with unreadable_before(session(139), warehouse.prices):
        assert collect_sorted_tuples(latest(warehouse), "ticker") == [("THIN",)]

    warehouse.prices.upsert(make_df([make_price_row("CORRECTED", session(5), 100.0)]))
    warehouse.prices.delete_dates([session(30)])
    expected = [("CORRECTED", 0), ("DELETED", -1.79), ("THIN", 0)]
    assert not signals.has_current_summaries(warehouse)
    assert collect_sorted_tuples(latest(warehouse), "ticker", "drawdown") == expected

    signals.refresh_summaries(warehouse)
    assert_same_rows(
        warehouse.summaries.read(), month_summaries(warehouse.prices.read())
    )
    with unreadable_before(session(139), warehouse.prices):
        assert (
            collect_sorted_tuples(latest(warehouse), "ticker", "drawdown") == expected
        )
