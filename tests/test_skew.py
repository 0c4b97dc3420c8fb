"""Tests that skew handling distributes hot keys across tasks without changing results."""

import itertools
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from barhouse.operators.dedupe import current_bars, current_bars_by_ticker
from barhouse.operators.pairing import with_tiles
from barhouse.operators.quality import failed_prices
from barhouse.operators.revisions import price_revision_history
from barhouse.operators.sizing import fits_broadcast, fits_one_task
from barhouse.operators.skew import find_hot_keys, salted_join, skew_anti_join
from barhouse.schemas import MARKET_HOLIDAYS
from tests.support import (
    MONDAY,
    assert_same_rows,
    evening_of,
    make_df,
    make_price_history,
    make_price_row,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture
def skewed():
    keys = (
        ["hot"] * 2000
        + ["unmatched"] * 500
        + [None] * 300
        + [f"k{n}" for n in range(200)]
    )
    return make_df([(key, n) for n, key in enumerate(keys)], "ticker string, id long")


@pytest.fixture
def lookup():
    return make_df(
        [("hot", 1), ("hot", 2), ("k7", 3), (None, 4)], "ticker string, value int"
    )


@pytest.fixture
def reloaded_bar():
    """Return two price histories where one bar has 600 extra loads, each duplicated."""
    closes = itertools.cycle([1.0, 1.0, None, None, 2.0])
    reloads = [
        make_price_row(
            "AAA",
            MONDAY,
            next(closes),
            run_ts=evening_of(MONDAY) + timedelta(seconds=n),
        )
        for n in range(1, 601)
    ]
    return make_df(
        make_price_history([5.0, 6.0])
        + make_price_history([7.0, 8.0], "BBB")
        + reloads * 2
    )


def test_find_hot_keys_returns_keys_with_salt_counts(skewed):
    assert collect_sorted_tuples(find_hot_keys(skewed, ["ticker"], 100)) == [
        ("hot", 20),
        ("unmatched", 5),
        (None, 3),
    ]
    assert find_hot_keys(skewed, ["ticker"], 100_000) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(either_size, skewed, lookup, how):
    joined_df = salted_join(skewed, lookup, ["ticker"], how, rows_per_task=100)
    assert_same_rows(joined_df, skewed.join(lookup, "ticker", how))


def test_skew_anti_join_matches_plain_anti_join_with_duplicate_rows(
    either_size, skewed, lookup
):
    duplicates_df = skewed.select("ticker")
    unmatched_df = skew_anti_join(duplicates_df, lookup, ["ticker"], rows_per_task=100)
    assert_same_rows(unmatched_df, duplicates_df.join(lookup, "ticker", "left_anti"))


def test_salted_join_distributes_hot_key_across_partitions(
    large_inputs, skewed, lookup
):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(shuffle_join_conf):
        joined_df = salted_join(
            skewed, lookup, ["ticker"], "left_semi", rows_per_task=20
        )
        rows_per_partition = Counter(
            collect_sorted_tuples(joined_df.select(F.spark_partition_id()))
        )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


def test_input_of_unknown_size_is_treated_as_large(spark, lookup):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id long"
    )
    assert fits_one_task(lookup) and fits_broadcast(lookup)
    assert not fits_one_task(unknown_size_df) and not fits_broadcast(unknown_size_df)


@pytest.mark.parametrize("rows_per_ticker", [50, 20_000])
def test_current_bars_by_ticker_matches_current_bars(reloaded_bar, rows_per_ticker):
    by_ticker_df = current_bars_by_ticker(reloaded_bar, rows_per_ticker)
    assert_same_rows(by_ticker_df, current_bars(reloaded_bar))
    assert collect_sorted_tuples(by_ticker_df, "close") == [
        (2.0,),
        (6.0,),
        (7.0,),
        (8.0,),
    ]


def test_skew_handling_preserves_revision_history(reloaded_bar):
    revisions_df = price_revision_history(reloaded_bar, rows_per_task=50)
    assert_same_rows(revisions_df, price_revision_history(reloaded_bar))
    assert revisions_df.count() == 4 + 360


def test_all_rows_of_hot_key_fail_duplicate_check(reloaded_bar):
    holidays_df = make_df([], MARKET_HOLIDAYS)
    failed_rows = failed_prices(reloaded_bar, holidays_df, rows_per_task=50).collect()
    assert sum(row.copies for row in failed_rows) == 1201
    assert all("duplicate_check" in row.failed_tests for row in failed_rows)


def test_tiles_have_bounded_size_and_cover_each_pair_once(either_size):
    rows = [(1, f"T{n}") for n in range(120)] + [(2, "T1"), (2, "T2")]
    tiles = defaultdict(list)
    for row in with_tiles(
        make_df(rows, "list_id long, ticker string"), ["list_id"], 10
    ).collect():
        tiles[row.list_id, row.low_block, row.high_block].append(row)

    pair_counts = Counter(
        (list_id, frozenset([a.ticker, b.ticker]))
        for (list_id, *blocks), members in tiles.items()
        for a, b in itertools.combinations(members, 2)
        if sorted([a.block, b.block]) == blocks
    )
    assert len(pair_counts) == 120 * 119 // 2 + 1
    assert set(pair_counts.values()) == {1}
    assert max(map(len, tiles.values())) <= 40
