import re
from datetime import date

import pyarrow as pa
import pytest

from barhouse.operators import ranking
from barhouse.plans import reports
from barhouse.plans.warehouse import Warehouse
from barhouse.queries import sql
from barhouse.queries.loads import load_to_reports
from barhouse.sources import buckets
from tests.markets import MARKET
from tests.support import (
    list_data_files,
    make_df,
    make_price_row,
    run_sql,
    session,
    collect_sorted_tuples,
    write_inputs,
)

DATES = reports.ReportDates(session(259))


def compute_column_totals(name, report):
    values = {
        field: report[field.name].drop_null().to_pylist() for field in report.schema
    }
    dates = [
        day
        for field, days in values.items()
        if pa.types.is_date(field.type)
        for day in days
    ]
    for field, non_null in values.items():
        if pa.types.is_integer(field.type) or pa.types.is_floating(field.type):
            total = pytest.approx(sum(map(abs, non_null)))
            yield name, field.name, len(report), len(non_null), total, max(
                dates, default=None
            )


def test_published_report_totals_match_reference_sql(spark, tmp_path, messy_data):
    prices = run_sql(sql.load_sql("daily_load"), messy_data).to_pylist()
    input_dir = write_inputs(tmp_path, stock_prices=prices)
    sql_reports = {
        name: run_sql(sql.load_sql(name), input_dir) for name in reports.REPORTS
    }
    expected = [
        row
        for name, report in sql_reports.items()
        for row in compute_column_totals(name, report)
    ]
    assert len(reports.REPORTS) == 24
    assert collect_sorted_tuples(load_to_reports(spark, messy_data)) == sorted(expected)


def find_ticker_shuffles(df, capsys):
    df.explain()
    return re.findall(r"Exchange \w+partitioning\(ticker", capsys.readouterr().out)


def test_bars_are_shuffled_by_ticker_once_for_all_reports(built, monkeypatch, capsys):
    captured_dfs = []
    original_fn = buckets.current_bars_by_ticker

    def spy(*args, **kwargs):
        captured_dfs.append(original_fn(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(buckets, "current_bars_by_ticker", spy)
    reports.ensure_bucketed_histories(built)
    bars_df = reports.ensure_bucketed_histories(built)
    assert [len(find_ticker_shuffles(df, capsys)) for df in captured_dfs] == [1]
    bucket_files = list_data_files(built.histories.path)
    assert len(
        {re.search(r"_(\d+)\.c000", path.name)[1] for path in bucket_files}
    ) == len(bucket_files)

    # Sorted reports are staged first, so the sort only shuffles the small result.
    staged_dfs = []
    monkeypatch.setattr(
        ranking, "stage", lambda df: staged_dfs.append(df) or df.limit(0)
    )
    report_dfs = [
        report(bars_df, DATES) for report in reports.PUBLISHED_REPORTS.values()
    ]
    assert staged_dfs and not any(
        find_ticker_shuffles(df, capsys) for df in report_dfs + staged_dfs
    )

    reports.run_report(built, "drawdown", DATES).explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and not re.search("Sort|Exchange", plan)


def test_bucketed_histories_are_reused_until_prices_change(spark, built):
    def count_bars(warehouse):
        return reports.run_report(warehouse, "numbered_history", DATES).count()

    reports.ensure_bucketed_histories(built)
    other = Warehouse(spark, built.root)
    assert other.histories.is_current() and count_bars(other) == len(MARKET)
    other.prices.upsert(make_df([make_price_row("DAILY", session(260), 1.0)]))
    assert not built.histories.is_current() and count_bars(built) == len(MARKET) + 1
    assert reports.ensure_bucketed_histories(built).count() == len(MARKET) + 1
    assert not spark.catalog.listTables(pattern="barhouse_buckets_*")


def test_pivot_months_end_with_current_month():
    assert list(reports.ReportDates(date(2026, 2, 28)).pivot_months().items()) == [
        ("2025-11", "Nov25"),
        ("2025-12", "Dec25"),
        ("2026-01", "Jan26"),
        ("2026-02", "Feb26"),
    ]
