"""Test that a warehouse bucketed by ticker never shuffles features or moving averages."""

import re
import shutil

import pytest
from pyspark.sql import DataFrameWriter

from barhouse.operators import merge, models
from barhouse.plans import builds, lookback, refresh, retractions
from barhouse.plans.warehouse import Warehouse
from barhouse.queries import refreshes
from barhouse.sources.buckets import NUM_BUCKETS_CONF
from barhouse.streaming.prices import take_prices
from barhouse.streaming.tables import LiveWarehouse
from tests.markets import assert_matches_full_rebuild, make_random_walk
from tests.support import (
    assert_same_rows,
    evening_of,
    make_df,
    make_price_row,
    session,
    settings,
    collect_sorted_tuples,
    write_inputs,
)

EXISTING_PRICES = [
    *make_random_walk("DAILY", range(62)),
    *make_random_walk("GAPPED", [n for n in range(62) if n != 55]),
    *make_random_walk("YOUNG", range(35, 62)),
]
INCOMING_PRICES = [
    make_price_row("GAPPED", session(55), 500.0, run_ts=evening_of(session(62))),
    make_price_row("DAILY", session(62), 120.0),
]


@pytest.fixture(scope="module")
def bucketed_once(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("bucketed")))
    with settings({NUM_BUCKETS_CONF: "2"}):
        warehouse.settle_buckets(make_df(EXISTING_PRICES))
    warehouse.prices.replace(make_df(EXISTING_PRICES))
    builds.build_models(warehouse)
    return warehouse


@pytest.fixture
def bucketed(bucketed_once, warehouse):
    shutil.copytree(bucketed_once.root, warehouse.root)
    return warehouse


@pytest.fixture
def shuffles_of(monkeypatch, capsys):
    """Count the shuffles containing any given column, across all plans written or explained so far.

    Shuffles that join ranks back are excluded: only their null-ticker rows contain features.
    """
    shuffles = []

    def with_explain(write):
        def explain_and_write(writer, target):
            # Spark may keep a redundant repartition at the root of a plan, but not under a write.
            writer._df.mapInArrow(lambda batches: batches, writer._df.schema).explain(
                "formatted"
            )
            write(writer, target)

        return explain_and_write

    def count_shuffles(*column_names):
        exchange_inputs = re.findall(
            r"^\(\d+\) Exchange\nInput (.*)", capsys.readouterr().out, re.MULTILINE
        )
        shuffles.extend(set(re.findall(r"(\w+)#", line)) for line in exchange_inputs)
        assert shuffles
        return sum(
            "position" not in columns and not columns.isdisjoint(column_names)
            for columns in shuffles
        )

    for method in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_explain(getattr(DataFrameWriter, method))
        )
    with settings(
        {NUM_BUCKETS_CONF: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield count_shuffles


def test_streaming_ingest_does_not_shuffle_features(spark, tmp_path, shuffles_of):
    warehouse = LiveWarehouse(spark, str(tmp_path))
    for batch in (EXISTING_PRICES, INCOMING_PRICES):
        take_prices(warehouse, make_df(batch))
    assert shuffles_of("vol_20d") == 0
    assert_same_rows(
        warehouse.mart.read(),
        models.mart_stock_features(make_df(EXISTING_PRICES + INCOMING_PRICES)),
    )


def test_large_load_enables_bucketing_only_for_new_warehouse(
    spark, tmp_path, large_inputs
):
    make_df(EXISTING_PRICES).write.parquet(str(tmp_path / "load"))
    prices_df = spark.read.parquet(str(tmp_path / "load"))
    new_warehouse, existing_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("new", "used")
    )
    builds.build_fact(existing_warehouse, prices_df)
    assert (
        new_warehouse.settle_buckets(prices_df)
        == Warehouse(spark, new_warehouse.root).buckets.count()
        > 0
    )
    assert existing_warehouse.settle_buckets(prices_df) == 0


def test_union_of_bucketed_tables_has_one_group_per_ticker(bucketed):
    counts_df = (
        bucketed.fact.read().union(bucketed.fact.read()).groupBy("ticker").count()
    )
    assert collect_sorted_tuples(counts_df) == [
        ("DAILY", 124),
        ("GAPPED", 122),
        ("YOUNG", 54),
    ]


def test_bucketed_mart_preserves_null_ticker_rows(warehouse):
    bars_df = make_df(
        [
            *EXISTING_PRICES,
            *(
                bar | {"ticker": None}
                for bar in make_random_walk("NAMELESS", range(60))
            ),
        ]
    )
    with settings({NUM_BUCKETS_CONF: "2"}):
        builds.build_mart(warehouse, bars_df)
    assert_same_rows(warehouse.mart.read(), models.mart_stock_features(bars_df))


def test_initial_lookback_refresh_shuffles_prices_once_and_no_models(
    warehouse, shuffles_of
):
    lookback.refresh_models(warehouse, make_df(EXISTING_PRICES))
    assert (shuffles_of("open"), shuffles_of("vol_20d", "ma_50")) == (1, 0)
    assert_matches_full_rebuild(warehouse)


def test_drops_only_fully_loaded_dates_from_batch():
    days = [session(n) for n in (-20_000, *range(140))]
    existing_keys = [(ticker, day) for ticker in ("AAA", "BBB") for day in days] + [
        (None, days[3])
    ]
    new_keys = [("CCC", day) for day in days[::2]] + [("AAA", None)]
    key_schema = "ticker string, trade_date date"
    actual_df = merge.drop_fully_loaded_dates(
        make_df(existing_keys, key_schema),
        make_df(existing_keys + new_keys * 2, key_schema),
    )
    expected_dates = {*days[::2], days[3], None}
    assert_same_rows(
        actual_df,
        make_df(
            [key for key in existing_keys + new_keys * 2 if key[1] in expected_dates],
            key_schema,
        ),
    )


def test_full_month_retraction_and_report_do_not_shuffle_models(bucketed, shuffles_of):
    tables = _, fact, _, mart = (
        bucketed.prices,
        bucketed.fact,
        bucketed.metrics,
        bucketed.mart,
    )
    snapshot_df = fact.partitions.stage(models.snapshot_ranks(fact.read(), mart.read()))
    retractions.retract_dates(bucketed, [session(50), *fact.partitions.days_of(202601)])
    report_df = models.retraction_report(
        snapshot_df, *(table.read() for table in tables)
    )
    report_df.explain("formatted")
    assert shuffles_of("return_50d", "ma_50", "old_momentum_rank") == 0
    assert report_df.filter("price_rows = 0").count() == 2 * 20 + 3
    assert_matches_full_rebuild(bucketed)


def test_corrections_shuffle_each_load_once_and_no_models(spark, tmp_path, shuffles_of):
    last_refresh = evening_of(session(62))
    correction = make_price_row("DAILY", session(58), 1.0, run_ts=last_refresh)
    data_dir = write_inputs(
        tmp_path, stock_prices=[*EXISTING_PRICES, *INCOMING_PRICES, correction]
    )
    report_df = refreshes.propagate_corrections(spark, data_dir, last_refresh)
    report_df.explain("formatted")
    assert (shuffles_of("open"), shuffles_of("vol_20d", "ma_50")) == (2, 0)
    assert collect_sorted_tuples(report_df, "action", "close") == [
        ("insert", 120),
        ("insert", 500),
        ("update", 1),
    ]


def test_mart_audit_does_not_shuffle_features(bucketed, shuffles_of):
    audit_df = lookback.audit_mart(bucketed)
    audit_df.explain("formatted")
    assert shuffles_of("vol_20d") == 0
    assert (
        collect_sorted_tuples(audit_df, "wrong_ranks", "wrong_volatility")
        == [(0, 0)] * 11
    )


def test_daily_totals_from_catalog_do_not_shuffle_tickers(spark, bucketed, shuffles_of):
    *_, mart_name = bucketed.publish("bucketed")
    totals_df = models.daily_totals(spark.table(mart_name), "return_20d")
    totals_df.explain("formatted")
    assert shuffles_of("ticker") == 0
    assert collect_sorted_tuples(totals_df, "tickers") == [(1,), *[(2,)] * 10]


def test_late_bar_merge_does_not_shuffle_features(bucketed, shuffles_of, large_inputs):
    refresh.refresh_fact(bucketed, make_df(EXISTING_PRICES + INCOMING_PRICES))
    refresh.refresh_mart(bucketed)
    assert shuffles_of("vol_20d") == 0
    assert_same_rows(
        bucketed.mart.read(),
        models.mart_stock_features(make_df(EXISTING_PRICES + INCOMING_PRICES)),
    )


def test_chained_lookback_merge_does_not_shuffle_features(bucketed, shuffles_of):
    refresh.refresh_fact(bucketed, make_df(INCOMING_PRICES))
    lookback.refresh_mart(bucketed, lookback.CHAINED_LOOKBACK)
    assert shuffles_of("vol_20d") == 0
    rebuilt_df = models.mart_stock_features(make_df(EXISTING_PRICES + INCOMING_PRICES))
    assert_same_rows(
        bucketed.mart.read().drop("prev_close"), rebuilt_df.drop("prev_close")
    )
    assert bucketed.mart.read().filter("prev_close = 500").isEmpty()


def test_full_build_shuffles_prices_once_and_no_models(bucketed, shuffles_of):
    builds.build_models(bucketed)
    assert (shuffles_of("open"), shuffles_of("vol_20d", "ma_50")) == (1, 0)
    assert_matches_full_rebuild(bucketed)


def test_standalone_lookback_does_not_shuffle_features(bucketed, shuffles_of):
    refresh.refresh_fact(bucketed, make_df(INCOMING_PRICES))
    lookback.refresh_mart(bucketed, lookback.STANDALONE_LOOKBACK)
    assert shuffles_of("vol_20d") == 0
    assert_same_rows(
        bucketed.mart.read(), models.mart_stock_features(make_df(EXISTING_PRICES))
    )
