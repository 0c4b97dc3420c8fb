import math

import numpy as np
import pyarrow as pa
import pytest

from barhouse.operators import selection

QUANTILES = [0, 0.25, 1 / 3, 0.5, 0.95, 1]
RNG = np.random.default_rng(0)


@pytest.mark.parametrize(
    "values",
    [
        RNG.lognormal(size=30_000),
        np.concatenate([np.ones(10_000), RNG.normal(1, size=20_000)]),
        np.repeat([-0.0, 0.0, 2.0, 3.0], 7_500),
        np.array([7.0]),
    ],
    ids=["distinct", "a third tied", "ranks between ties", "one value"],
)
def test_quantiles_match_numpy_and_selection_prunes_most_values(
    spark, monkeypatch, values
):
    counts, original_select = [], selection._select
    monkeypatch.setattr(
        selection,
        "_select",
        lambda *args: counts.append(args[0].count) or original_select(*args),
    )
    df = spark.createDataFrame(pa.table({"x": [*values, None, math.nan]})).repartition(
        4
    )
    actual = selection.exact_quantiles(df, "x", QUANTILES, max_sorted=100)
    assert actual == pytest.approx(np.quantile(values, QUANTILES), rel=1e-12)
    assert counts[0] == len(values) and sum(counts[1:]) <= len(values) / 20


def test_quantiles_of_empty_input_are_none(spark):
    assert selection.exact_quantiles(spark.range(0), "id", [0.5, 1]) == [None, None]
