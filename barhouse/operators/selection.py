"""Exact quantiles of a whole column, without a global sort or a full shuffle.

An approximate quantile sketch picks two pivots around each target rank. An exact count then locates
each rank on a pivot or between two, and the search recurses into the matching intervals. Sketch
accuracy only affects how fast the search converges, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.sources.scratch import stage_and_observe

MAX_SORTED_VALUES = 100_000

_SKETCH_ACCURACY = 1_000


class _StagedValues(NamedTuple):
    rows: DataFrame
    count: int
    pivots: list[float]


def exact_quantiles(
    rows: DataFrame,
    value: str,
    probabilities: Sequence[float],
    max_sorted: int = MAX_SORTED_VALUES,
) -> list[float | None]:
    """Compute linearly interpolated quantiles, ignoring nulls and NaN.

    Every quantile is None if there are no values. No task sorts more than ``max_sorted`` values,
    regardless of the number of duplicates.
    """
    valid_df = rows.select(F.col(value).cast("double").alias("value")).dropna()
    values = _stage_and_sketch(valid_df, probabilities)
    if not values.count:
        return [None] * len(probabilities)
    positions = [p * (values.count - 1) for p in probabilities]
    ranks = {round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)}
    value_by_rank = _select(values, ranks, max_sorted)
    bounds = (
        (value_by_rank[math.floor(pos)], value_by_rank[math.ceil(pos)], pos % 1)
        for pos in positions
    )
    return [
        low if low == high else low + (high - low) * weight
        for low, high, weight in bounds
    ]


def _stage_and_sketch(rows: DataFrame, probabilities: Iterable[float]) -> _StagedValues:
    """Stage the values, computing their count and pivots around each quantile in the same pass."""
    margins = (-2 / _SKETCH_ACCURACY, 2 / _SKETCH_ACCURACY)
    pivot_probs = [
        min(max(p + margin, 0.0), 1.0) for p in probabilities for margin in margins
    ]
    pivots = F.percentile_approx("value", pivot_probs, _SKETCH_ACCURACY)
    rows, observed = stage_and_observe(rows, count=F.count("*"), pivots=pivots)
    return _StagedValues(rows, observed["count"], sorted(set(observed["pivots"] or ())))


def _select(
    values: _StagedValues, ranks: Collection[int], max_sorted: int
) -> dict[int, float]:
    """Return the value at each zero-based rank."""
    if values.count <= max_sorted:
        sorted_df = values.rows.agg(
            F.sort_array(F.collect_list("value")).alias("ordered")
        )
        return dict(
            zip(
                ranks,
                sorted_df.selectExpr(*(f"ordered[{rank}]" for rank in ranks)).first(),
            )
        )

    # Bin 2n + 1 holds the values equal to pivot n; bin 2n holds those between pivots n - 1 and n.
    conditions = [
        f"value {op} double('{pivot!r}')" for pivot in values.pivots for op in "<="
    ]
    cases = " ".join(
        f"WHEN {condition} THEN {index}" for index, condition in enumerate(conditions)
    )
    bin_expr = F.expr(f"CASE {cases} ELSE {len(conditions)} END")

    value_by_rank, new_ranks, candidate_bins, offset, candidate_count = {}, {}, [], 0, 0
    for index, size in sorted(
        values.rows.groupBy(bin_expr.alias("cell")).count().collect()
    ):
        bin_ranks = [rank for rank in ranks if offset <= rank < offset + size]
        if index % 2:
            value_by_rank |= dict.fromkeys(bin_ranks, values.pivots[index // 2])
        elif bin_ranks:
            new_ranks |= {rank: rank - offset + candidate_count for rank in bin_ranks}
            candidate_bins.append(index)
            candidate_count += size
        offset += size
    if not new_ranks:
        return value_by_rank

    candidates = _StagedValues(
        values.rows.filter(bin_expr.isin(candidate_bins)), candidate_count, pivots=[]
    )
    if candidate_count > max_sorted:
        candidates = _stage_and_sketch(
            candidates.rows, (rank / candidate_count for rank in new_ranks.values())
        )
    value_by_new_rank = _select(candidates, new_ranks.values(), max_sorted)
    return value_by_rank | {
        rank: value_by_new_rank[new_rank] for rank, new_rank in new_ranks.items()
    }
