import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barhouse.analytics import comovement, similarity
from barhouse.operators.components import connected_components
from barhouse.queries import sql
from barhouse.queries.common import read_bars
from barhouse.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    make_df,
    make_price_history,
    run_sql,
    session,
    settings,
    collect_sorted_tuples,
)


def bars_with_returns(returns):
    """Build bars for one ticker per row of ``returns``, with a base bar for the first return."""
    closes = 100 * np.cumprod(
        np.pad(1 + returns, ((0, 0), (1, 0)), constant_values=1), axis=1
    )
    return [
        bar
        for n, row in enumerate(closes)
        for bar in make_price_history(row.tolist(), f"T{n:03}")
    ]


def test_tiled_and_batched_correlations_match_reference_sql(
    spark, messy_data, monkeypatch, large_inputs
):
    monkeypatch.setattr(comovement, "_CELLS_PER_BATCH", 1000)
    watchlist_df = Inputs(spark, messy_data).watchlist
    actual_df = comovement.watchlist_correlations(
        read_bars(spark, messy_data), watchlist_df
    )
    assert_same_rows(
        actual_df, run_sql(sql.load_sql("watchlist_correlations"), messy_data)
    )


def test_tiled_search_returns_pairs_meeting_correlation_threshold(
    spark, messy_data, monkeypatch
):
    monkeypatch.setattr(comovement, "_CELLS_PER_BATCH", 1000)
    watchlist_df = Inputs(spark, messy_data).watchlist
    pairs_df = comovement.find_correlated_watchlist_pairs(
        read_bars(spark, messy_data), watchlist_df, 0.05
    )
    all_correlations = run_sql(sql.load_sql("watchlist_correlations"), messy_data)
    expected = {
        row[:2] for row in collect_sorted_tuples(all_correlations) if row[-1] >= 0.05
    }
    assert set(collect_sorted_tuples(pairs_df)) == expected and 0 < len(expected) < len(
        all_correlations
    )


def test_skewed_ticker_replication_is_spread_across_tasks(monkeypatch, large_inputs):
    monkeypatch.setattr(comovement, "_HISTORIES_PER_TASK", 20)
    batch_tickers_df = make_df(
        [(batch, "EVERYWHERE") for batch in range(1000)], "batch long, ticker string"
    )
    histories_df = make_df(
        [("EVERYWHERE", [0.1])], "ticker string, returns array<double>"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        replicated_df = comovement.replicate_histories_to_batches(
            batch_tickers_df, histories_df
        )
        rows_per_task = Counter(
            collect_sorted_tuples(
                replicated_df.select(F.spark_partition_id().alias("task"))
            )
        )
    assert rows_per_task.total() == 1000 and max(rows_per_task.values()) < 300


def test_connected_components_on_chain_star_and_random_graphs():
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 1400)),
        *((rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)),
        (5000, 5000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            connected_components(make_df(edges * 2, "one long, other long"))
        )
        == expected
    )


@pytest.mark.parametrize("block_size", [10, 1000])
def test_similar_tickers_has_high_recall_and_no_false_positives(block_size):
    rng = np.random.default_rng(0)
    cluster_ids = np.repeat(np.arange(41), [100] + [5] * 40)
    returns = 0.01 * (
        rng.normal(size=(41, 60))[cluster_ids] + 0.3 * rng.normal(size=(300, 60))
    )
    ineligible_bars = make_price_history([5.0] * 61, "FLAT") + make_price_history(
        [1.0, 2.0, 1.0], "SHORT"
    )
    corr_matrix = np.corrcoef(returns)
    true_pairs = {
        (f"T{a:03}", f"T{b:03}"): corr_matrix[a, b]
        for a, b in np.argwhere(np.triu(corr_matrix >= 0.9, 1))
    }

    bars_df = make_df(bars_with_returns(returns) + ineligible_bars)
    actual = collect_sorted_tuples(
        similarity.similar_tickers(bars_df, block_size=block_size)
    )
    assert len({(a, b) for a, b, _ in actual}) == len(actual) >= 0.97 * len(true_pairs)
    assert [corr for _, _, corr in actual] == pytest.approx(
        [true_pairs[a, b] for a, b, _ in actual]
    )


def test_unrelated_tickers_do_not_affect_similar_pairs():
    rng = np.random.default_rng(2)
    paired_returns = np.repeat(
        rng.normal(size=(100, 60)), 2, axis=0
    ) + 0.3 * rng.normal(size=(200, 60))
    all_returns = np.vstack([paired_returns, rng.normal(size=(1100, 60))])
    baseline_pairs, full_market_pairs = (
        collect_sorted_tuples(
            similarity.similar_tickers(
                make_df(bars_with_returns(0.01 * returns)), miss_rate=0.5
            )
        )
        for returns in (paired_returns, all_returns)
    )
    assert (
        0 < len(baseline_pairs) < np.triu(np.corrcoef(paired_returns) >= 0.9, 1).sum()
    )
    assert [pair[:2] for pair in baseline_pairs] == [
        pair[:2] for pair in full_market_pairs
    ]


def test_return_uses_previous_close_from_long_before_window():
    bars_df = make_df(
        make_price_history([1.0, 2.0]) + make_price_history([3.0], start=100)
    )
    (row,) = similarity.return_vectors(bars_df, [session(99), session(100)]).collect()
    assert (row.vector, row.known_days) == ([0, 0.5], 1)


def test_factors_match_singular_value_decomposition():
    returns = np.random.default_rng(1).standard_t(3, size=(80, 70)).clip(-15, 15) * 0.05
    _, singular_values, singular_vectors = np.linalg.svd(
        returns[:, -60:].clip(-0.2, 0.2)
    )
    factors = collect_sorted_tuples(
        similarity.return_factors(make_df(bars_with_returns(returns)))
    )

    assert len(factors) == 3 * 60
    for index in range(3):
        _, _, weights, variance_ratios = zip(*factors[60 * index : 60 * (index + 1)])
        assert abs(np.dot(weights, singular_vectors[index])) == pytest.approx(1)
        assert max(weights) > -min(weights)
        assert variance_ratios[0] == pytest.approx(
            singular_values[index] ** 2 / np.sum(singular_values**2)
        )


def test_omits_factors_with_zero_explained_variance():
    returns = np.outer([1, 2, -1], np.linspace(-0.01, 0.02, 10))
    factors_df = similarity.return_factors(make_df(bars_with_returns(returns)))
    assert set(collect_sorted_tuples(factors_df, "factor")) == {(1,)}
