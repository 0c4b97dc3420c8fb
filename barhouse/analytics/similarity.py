"""Similarity search and factor extraction on each ticker's vector of recent returns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions import kernels
from barhouse.operators.dedupe import keep_last
from barhouse.operators.models import with_returns
from barhouse.operators.pairing import TILE, with_tiles
from barhouse.operators.skew import fan_out
from barhouse.schemas import BAR_KEY
from barhouse.sources.scratch import stage

WINDOW_DAYS = 60

# Factors with an explained variance ratio below this are floating-point noise.
_MIN_EXPLAINED_VARIANCE_RATIO = 1e-12


def latest_dates(bars: DataFrame, num_dates: int) -> list[date]:
    """Return the latest ``num_dates`` distinct trade dates in ascending order."""
    dates_df = (
        bars.select("trade_date")
        .distinct()
        .orderBy(F.desc("trade_date"))
        .limit(num_dates)
    )
    return sorted(day for (day,) in dates_df.collect())


def return_vectors(bars: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build a ``vector`` of returns on ``dates`` for each ticker, filling missing values with 0.

    ``known_days`` counts the non-null returns. Before the window, only each ticker's latest bar
    is kept, to supply the previous close for its first return.
    """
    closes = bars.select(*BAR_KEY, "close")
    in_window = F.col("trade_date") >= min(dates, default=date.max)
    prior_closes = keep_last(closes.where(~in_window), ["ticker"], ["trade_date"])
    returns_by_date = F.map_from_entries(
        F.collect_list(F.struct("trade_date", "daily_return"))
    )
    vector = F.transform(
        F.lit(list(dates)).cast("array<date>"),
        lambda day: F.coalesce(F.try_element_at("by_date", day), F.lit(0.0)),
    )
    return (
        with_returns(closes.where(in_window).unionByName(prior_closes))
        .where(F.isnotnull("daily_return"))
        .groupBy("ticker")
        .agg(returns_by_date.alias("by_date"))
        .select("ticker", vector.alias("vector"), F.size("by_date").alias("known_days"))
    )


def _generate_lsh_hyperplanes(
    bits: int, width: int, threshold: float, miss_rate: float
) -> np.ndarray:
    """Generate enough bands of ``bits`` hyperplanes to meet ``miss_rate`` at ``threshold``."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    bands = (
        1 if collision_prob == 1 else math.ceil(math.log(miss_rate, 1 - collision_prob))
    )
    return np.random.default_rng(0).standard_normal((bands, bits, width))


def similar_tickers(
    bars: DataFrame,
    threshold: float = 0.9,
    min_days: int = 50,
    miss_rate: float = 0.01,
    bits: int = 16,
    block_size: int = 2_000,
) -> DataFrame:
    """Find ticker pairs across the market whose recent return correlation reaches ``threshold``.

    Random-hyperplane LSH (Charikar, 2002) hashes the vectors into buckets, using ``bits``
    hyperplanes per band. Only vectors in the same bucket are compared, by matrix multiplication.
    Buckets larger than ``block_size`` are tiled rather than truncated. Correlations are exact; the
    false negative rate is ``miss_rate`` at the threshold and lower above it. Whether a pair is
    found depends only on its two vectors. Each extra bit halves the bucket size and requires about
    a sixth more bands.

    Comparisons are quadratic in the ticker count, so set ``bits`` near log2 of that count. At the
    default threshold and miss rate, 16 bits need 53 bands and suit about 65,000 tickers, 20 bits
    need 100 and suit a million, and 24 bits need 188 and suit 16 million.
    """
    dates = latest_dates(bars, WINDOW_DAYS)
    has_variance = F.array_min("vector") < F.array_max("vector")
    eligible = return_vectors(bars, dates).where(
        (F.col("known_days") >= min_days) & has_variance
    )
    planes = _generate_lsh_hyperplanes(bits, len(dates), threshold, miss_rate)
    hashed = stage(
        eligible.select("ticker", "vector").mapInPandas(
            partial(kernels.sign_buckets, planes=planes),
            "ticker string, vector array<double>, buckets array<long>",
        )
    ).select("ticker", "vector", F.posexplode("buckets").alias("band", "bucket"))

    def find_tile_pairs(tile: pd.DataFrame) -> pd.DataFrame:
        return kernels.find_similar_pairs(tile, threshold)

    tile_key = ("band", "bucket", *TILE)
    return (
        fan_out(with_tiles(hashed, ["band", "bucket"], block_size), *tile_key)
        .withColumn("tile_size", F.count("*").over(Window.partitionBy(*tile_key)))
        .where(F.col("tile_size") > 1)
        .groupBy(*tile_key)
        .applyInPandas(find_tile_pairs, "one string, other string, correlation double")
        .groupBy(
            F.least("one", "other").alias("ticker_a"),
            F.greatest("one", "other").alias("ticker_b"),
        )
        .agg(F.max("correlation").alias("correlation"))
    )


def return_factors(
    bars: DataFrame, num_factors: int = 3, max_move: float = 0.2
) -> DataFrame:
    """Compute the top principal components of recent returns, as a weight per factor and date.

    Returns are clipped to +/- ``max_move`` so that stock splits do not dominate, and are not
    centred. Spark aggregates a dates-by-dates Gram matrix over all tickers; only that small matrix
    is collected to the driver.
    """
    dates = latest_dates(bars, WINDOW_DAYS)
    width = len(dates)
    limit = F.lit(max_move)
    clipped = F.transform("vector", lambda x: F.least(F.greatest(x, -limit), limit))
    cells = (
        return_vectors(bars, dates)
        .select(clipped.alias("vector"))
        .mapInPandas(
            partial(kernels.gram_cells, width=width), "cell long, value double"
        )
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    gram = np.zeros((width, width))
    for cell, value in cells.collect():
        gram.flat[cell] = value

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    rows = []
    for factor, index in enumerate(np.argsort(-eigenvalues)[:num_factors], start=1):
        if eigenvalues[index] > _MIN_EXPLAINED_VARIANCE_RATIO * gram.trace():
            weights = eigenvectors[:, index]
            weights = weights * np.sign(weights[np.abs(weights).argmax()])
            ratio = float(eigenvalues[index] / gram.trace())
            rows += [
                (factor, day, float(weight), ratio)
                for day, weight in zip(dates, weights)
            ]
    return bars.sparkSession.createDataFrame(
        rows, "factor int, trade_date date, weight double, explained_share double"
    )
