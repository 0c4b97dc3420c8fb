import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barhouse.operators.ranking import (
    position_by_range_partitions,
    quantile_by_position,
    top_per_group,
    with_position,
)
from tests.support import make_df, settings, collect_sorted_tuples


@pytest.fixture(autouse=True)
def many_slices():
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_positions_match_reference_sort_with_skew_ties_and_nulls(either_size):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 7 + ["a", "z", None]),
            rng.choice([None, 0.0, rng.random()]),
            n,
        )
        for n in range(3000)
    ]
    expected = {}
    for group_key in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group_key]
        group_rows.sort(key=lambda row: (row[1] is None, -(row[1] or 0), row[2]))
        expected |= {
            row[2]: (position, len(group_rows))
            for position, row in enumerate(group_rows, 1)
        }

    source_df = make_df(rows, "team string, value double, id long")
    ranked_df = with_position(source_df, ["team"], [F.desc_nulls_last("value"), "id"])
    assert {
        row.id: (row.position, row.group_size) for row in ranked_df.collect()
    } == expected


@pytest.mark.parametrize("count", [1, 2, 5, 1000])
def test_quantile_interpolation_matches_numpy(count):
    values = np.random.default_rng(count).normal(size=count).round(1)
    quantiles = [0.0, 0.5, 0.75, 0.95, 1.0]
    ranked_df = position_by_range_partitions(
        make_df([(v,) for v in values], "value double"), [], ["value"]
    )
    actual = ranked_df.agg(
        *(quantile_by_position("value", q) for q in quantiles)
    ).first()
    assert list(actual) == pytest.approx(np.quantile(values, quantiles))


def test_top_per_group_ranks_and_limits_each_group():
    source_df = make_df(
        [("a", 3), ("a", 1), ("a", 2), ("b", 9)], "team string, value int"
    )
    top_df = top_per_group(source_df, ["team"], ["value"], 2, "rank")
    assert collect_sorted_tuples(top_df) == [("a", 1, 1), ("a", 2, 2), ("b", 9, 1)]
