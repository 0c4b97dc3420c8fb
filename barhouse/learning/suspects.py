"""Anomaly scoring for bars that pass rule-based validation but may still be vendor errors.

Each bar gets five features, computed relative to its own ticker's history. The model is the
empirical distribution of each feature over all bars, and a bar's score is the sum of its tail
scores, as in ECOD (Li et al., 2022). The method is unsupervised.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions import series
from barhouse.schemas import BAR_KEY, PRICE_FIELDS
from barhouse.sources.scratch import stage

ANOMALY_FEATURES = ("close_spike", "odd_open", "long_wick", "odd_volume", "stale_copy")

# Features are binned by log(1 + value); the last bin starts near 150,000.
_BINS = 96
_BINS_PER_LOG_UNIT = 8

# Avoids division by zero for a ticker whose values never change.
_MIN_SCALE = 1e-3


def _distance_outside_neighbours(
    value: Column, before: Column, after: Column
) -> Column:
    """Return how far a value lies outside the range of its two neighbours; null if either is null.

    A level shift, such as a stock split, stays close to one neighbour and so scores zero.
    """
    return (F.abs(value - before) + F.abs(value - after) - F.abs(before - after)) / 2


def _spike_size(name: str) -> Column:
    """Return how far a value deviates from the adjacent bars.

    With only one neighbour, as for the latest bar, the change may be a level shift and is halved.
    """
    value = F.col(name)
    before = F.col(f"{name}_before")
    after = F.col(f"{name}_after")
    one_sided = F.abs(value - F.coalesce(before, after)) / 2
    return F.coalesce(_distance_outside_neighbours(value, before, after), one_sided)


def _typical_change(name: str) -> Column:
    change = F.col(name) - F.col(f"{name}_before")
    return F.greatest(
        series.robust_scale(change, series.unbounded_window()), F.lit(_MIN_SCALE)
    )


def _bin_index(value: Column) -> Column:
    index = F.floor(F.log1p(F.greatest(value, F.lit(0.0))) * _BINS_PER_LOG_UNIT)
    return F.least(index, F.lit(_BINS - 1)).cast("int")


def bin_bar_features(bars: DataFrame) -> DataFrame:
    """Return each bar's bin index for each feature. Null features go in the lowest bin."""
    prices = F.struct(*PRICE_FIELDS)
    log_scaled_df = bars.withColumns(
        {name: F.ln(name) for name in (*PRICE_FIELDS, "volume")}
    )
    windowed_df = log_scaled_df.withColumns(
        {
            **{f"{name}_before": series.lag(name) for name in ("close", "volume")},
            **{f"{name}_after": series.lead(name) for name in ("close", "volume")},
            "repeats": (prices == series.lag(prices)) & (F.col("high") > F.col("low")),
        }
    ).withColumns(
        {
            "price_step": _typical_change("close"),
            "volume_step": _typical_change("volume"),
        }
    )

    open_, high, low, close = map(F.col, PRICE_FIELDS)
    wick = F.greatest(high - F.greatest(open_, close), F.least(open_, close) - low)
    features = {
        "close_spike": _spike_size("close") / F.col("price_step"),
        "odd_open": _distance_outside_neighbours(open_, F.col("close_before"), close)
        / F.col("price_step"),
        "long_wick": wick / F.col("price_step"),
        "odd_volume": _spike_size("volume") / F.col("volume_step"),
        "stale_copy": F.col("repeats").cast("double"),
    }
    return windowed_df.select(
        *BAR_KEY, *(_bin_index(features[name]).alias(name) for name in ANOMALY_FEATURES)
    )


def _estimate_tail_scores(counts: np.ndarray) -> np.ndarray:
    """Return each bin's empirical tail score, floored in the far tail by an exponential fit.

    The errors themselves contaminate the far tail. Extrapolating the trend between the 90th and
    99th percentiles keeps the score of a gross error high, however many similar errors exist.
    """
    empirical = np.log10((counts.sum() + 1) / (counts[::-1].cumsum()[::-1] + 1))
    p90_bin, p99_bin = np.searchsorted(empirical, [1, 2])
    if p99_bin == _BINS:
        return empirical
    p90_bin = min(p90_bin, p99_bin - 1)
    edges = np.expm1(np.arange(_BINS) / _BINS_PER_LOG_UNIT)
    slope = (empirical[p99_bin] - empirical[p90_bin]) / (
        edges[p99_bin] - edges[p90_bin]
    )
    extrapolated = empirical[p99_bin] + slope * (edges - edges[p99_bin])
    return np.where(
        edges > edges[p99_bin], np.maximum(empirical, extrapolated), empirical
    )


def fit_tail_scores(binned_df: DataFrame) -> dict[str, list[float]]:
    """Estimate, per feature and bin, -log10 of the probability a normal bar is at least as extreme."""
    counts = {name: np.zeros(_BINS) for name in ANOMALY_FEATURES}
    histogram = binned_df.unpivot([], list(ANOMALY_FEATURES), "measure", "bin").groupBy(
        "measure", "bin"
    )
    for name, index, bar_count in histogram.count().collect():
        counts[name][index] = bar_count
    return {
        name: _estimate_tail_scores(bin_counts).tolist()
        for name, bin_counts in counts.items()
    }


def score_bars(
    binned_df: DataFrame, tail_scores: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Sum each bar's tail scores into ``score`` and report the top contributing feature."""
    feature_scores = F.array(
        *(F.lit(list(tail_scores[name]))[F.col(name)] for name in ANOMALY_FEATURES)
    )
    top_position = F.array_position("rarities", F.array_max("rarities")).cast("int")
    score = sum(F.col("rarities")[index] for index in range(len(ANOMALY_FEATURES)))
    return binned_df.withColumn("rarities", feature_scores).select(
        *BAR_KEY,
        score.alias("score"),
        F.when(
            score > 0, F.element_at(F.lit(list(ANOMALY_FEATURES)), top_position)
        ).alias("main_reason"),
    )


def suspect_bar_scores(bars: DataFrame) -> DataFrame:
    """Fit the anomaly model on ``bars`` and score each bar."""
    binned_df = stage(bin_bar_features(bars))
    return score_bars(binned_df, fit_tail_scores(binned_df))
