"""Test publishing prices and models to the Spark catalog under qualified names."""

import uuid
from datetime import date

import pytest

from barhouse import schemas
from barhouse.plans import refresh
from barhouse.plans.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    make_price_row,
    sum_scan_metric,
    session,
    collect_sorted_tuples,
)

DAYS = [date(2025, 12, 31), date(2026, 1, 5), date(2026, 2, 2), date(2026, 2, 28)]


@pytest.fixture
def database():
    return f"market_{uuid.uuid4().hex}"


@pytest.fixture(params=["month", "day"])
def published(request, spark, tmp_path, database):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), grain=request.param)
    warehouse.publish(database)
    assert spark.table(f"{database}.stock_prices").isEmpty()
    warehouse.prices.replace(
        make_df(make_price_row("AAA", day, float(n)) for n, day in enumerate(DAYS))
    )
    return warehouse


def closes(spark, database):
    return [
        close
        for (close,) in collect_sorted_tuples(
            spark.sql(f"SELECT close FROM {database}.stock_prices")
        )
    ]


def test_published_view_reflects_later_writes_from_any_writer(
    spark, published, database
):
    assert closes(spark, database) == [0, 1, 2, 3]
    assert spark.table(f"{database}.stock_prices").schema == schemas.STOCK_PRICES

    table = Warehouse(spark, f"file:{published.root}").prices
    table.upsert(
        make_df(
            [
                make_price_row("BBB", DAYS[1], 4.0),
                make_price_row("AAA", date(2026, 7, 1), 5.0),
            ]
        )
    )
    assert closes(spark, database) == [0, 1, 2, 3, 4, 5]
    table.upsert(make_df([make_price_row("AAA", DAYS[2], 6.0)]))
    table.delete_dates(DAYS[:1])
    assert closes(spark, database) == [1, 3, 4, 5, 6]


def test_date_filter_prunes_partitions(spark, published, database):
    def build_query():
        return spark.sql(
            f"SELECT * FROM {database}.stock_prices WHERE trade_date > '2026-01-31'"
        )

    assert (
        sum_scan_metric(build_query, "numPartitions")
        == {"month": 1, "day": 2}[published.grain]
    )
    assert collect_sorted_tuples(build_query(), "trade_date") == [
        (DAYS[2],),
        (DAYS[3],),
    ]


def test_published_views_reflect_model_refresh(spark, built, database):
    view_names = built.publish(database)
    initial_counts = [spark.table(name).count() for name in view_names]
    built.prices.upsert(make_df([make_price_row("DAILY", session(260), 120.0)]))
    refresh.refresh_models(built)
    tables = built.prices, built.fact, built.metrics, built.mart
    for name, initial_count, table in zip(view_names, initial_counts, tables):
        assert_same_rows(spark.table(name), table.read())
        assert spark.table(name).count() == initial_count + 1


def test_republishing_replaces_views_and_preserves_data_files(
    spark, tmp_path, database
):
    first, second = (
        Warehouse(spark, str(tmp_path / grain), grain=grain)
        for grain in ("month", "day")
    )
    for close, warehouse in enumerate((first, second)):
        warehouse.prices.replace(
            make_df([make_price_row("AAA", DAYS[0], float(close))])
        )
        warehouse.publish(database)
    first.prices.upsert(make_df([make_price_row("AAA", DAYS[1], 9.0)]))
    assert closes(spark, database) == [1]
    assert first.prices.read().count() == 2


def test_published_views_are_read_only_and_never_replace_unrelated_tables(
    spark, warehouse, database
):
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.fact_stock_daily_partitions")
    with pytest.raises(ValueError, match="is taken"):
        warehouse.publish(database)
    assert spark.table(f"{database}.fact_stock_daily_partitions").count() == 3
    with pytest.raises(Exception, match="view"):
        make_df([]).write.insertInto(f"{database}.stock_prices")
    with pytest.raises(ValueError, match="plain"):
        warehouse.publish("a; b")
