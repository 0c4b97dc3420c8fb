"""Test that a full build shuffles the fact table by ticker once for all models and their state."""

import pytest

from barhouse.operators import models, tails
from barhouse.plans import builds, refresh
from barhouse.schemas import FEATURES
from barhouse.sources import buckets
from tests.markets import MARKET, assert_matches_full_rebuild
from tests.support import assert_same_rows, make_df


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_models_do_not_shuffle_shared_histories(built_once, capsys):
    histories_df = builds.fact_histories(built_once)
    for transform in (models.stock_daily_metrics, models.with_features, tails.tails_of):
        assert "Exchange" not in get_query_plan(transform(histories_df), capsys)


def test_initial_refresh_reads_fact_table_once(warehouse, either_size):
    refresh.refresh_fact(warehouse, make_df(MARKET))
    original_read = type(warehouse.fact).read
    tables_read = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            type(warehouse.fact),
            "read",
            lambda t: tables_read.append(t) or original_read(t),
        )
        refresh.refresh_metrics_and_mart(warehouse)
    assert tables_read == [warehouse.fact]

    fact_df = warehouse.fact.read()
    unlisted_df = (
        models.with_features(fact_df).filter(~models.in_mart()).select(*FEATURES.names)
    )
    assert_matches_full_rebuild(warehouse)
    assert_same_rows(warehouse.unlisted_features.read(), unlisted_df)
    assert sorted(warehouse.tails.read().collect()) == sorted(
        tails.tails_of(fact_df).collect()
    )


def test_empty_warehouse_builds_empty_models(warehouse):
    builds.build_models(warehouse)
    assert warehouse.metrics.is_empty() and warehouse.mart.is_empty()


def test_group_by_on_appended_buckets_does_not_shuffle(spark, tmp_path, capsys):
    bucket_dir = str(tmp_path / "buckets")
    df = spark.range(20)
    for _ in range(2):
        buckets.append_buckets(df, bucket_dir, 3, ["id"])
    counts_df = (
        buckets.read_buckets(spark, bucket_dir, df.schema, 3, ["id"])
        .groupBy("id")
        .count()
    )
    assert "Exchange" not in get_query_plan(counts_df, capsys)
    assert sorted(counts_df.collect()) == [(n, 2) for n in range(20)]
