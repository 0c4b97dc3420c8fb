"""Pairwise return correlations and co-movement clusters for watchlist tickers."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions import kernels
from barhouse.operators.components import connected_components
from barhouse.operators.models import return_rows
from barhouse.operators.pairing import TILE, with_tiles
from barhouse.operators.skew import fan_out, salted_join
from barhouse.operators.watchlists import distinct_memberships, only_watched
from barhouse.sources.scratch import stage

_PAIR_KEY = ("ticker_a", "ticker_b")

# Target cell count (pairs x dates) per batch, which keeps each matrix near 16 MB.
_CELLS_PER_BATCH = 2_000_000

# Replicas of one return history produced per task, a few kilobytes each.
_HISTORIES_PER_TASK = 5_000


def _collect_return_histories(
    bars: DataFrame, watchlist: DataFrame, min_days: int
) -> DataFrame:
    """Collect each watched ticker's non-null returns into one row, at most one entry per date."""
    epoch_day = F.unix_date("trade_date").alias("days")
    return (
        return_rows(bars)
        .where(F.isnotnull("daily_return"))
        .groupBy("ticker")
        .agg(
            F.collect_list(
                F.struct(epoch_day, F.col("daily_return").alias("returns"))
            ).alias("points")
        )
        .where(F.size("points") >= min_days)
        .select("ticker", "points.days", "points.returns")
        .transform(only_watched, watchlist)
    )


def _build_watchlist_pairs(memberships: DataFrame, block_size: int) -> DataFrame:
    """Build ticker pairs that share a watchlist, with their list count and a ``home`` tile hash."""
    tile_key = ["list_id", *TILE]
    tiled = fan_out(with_tiles(memberships, ["list_id"], block_size), *tile_key)
    left, right = (
        tiled.withColumnsRenamed({"ticker": f"ticker_{side}", "block": f"block_{side}"})
        for side in "ab"
    )
    belongs_to_tile = (F.col("block_a") != F.col("block_b")) | (
        F.col(TILE[0]) == F.col(TILE[1])
    )
    return (
        left.join(right.hint("shuffle_hash"), tile_key)
        .where(belongs_to_tile & (F.col("ticker_a") < F.col("ticker_b")))
        .groupBy(*_PAIR_KEY)
        .agg(
            F.count("*").alias("shared_lists"),
            F.min(F.xxhash64(*tile_key)).alias("home"),
        )
    )


def _prepare_watchlist_histories(
    bars: DataFrame, watchlist: DataFrame, min_days: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return histories of at least ``min_days``, their memberships and the distinct date count."""
    histories = stage(_collect_return_histories(bars, watchlist, min_days))
    memberships = salted_join(
        distinct_memberships(watchlist),
        histories.select("ticker"),
        ["ticker"],
        "left_semi",
    )
    return (
        histories,
        memberships,
        max(1, histories.select(F.explode("days")).distinct().count()),
    )


def _compute_block_size(num_dates: int) -> int:
    return math.isqrt(_CELLS_PER_BATCH // num_dates) + 1


def replicate_histories_to_batches(
    wanted: DataFrame, histories: DataFrame
) -> DataFrame:
    """Replicate each history once per ``batch`` containing its ticker, keyed by ``wanted_by``.

    A ticker on most watchlists is a hot key, so the join is salted to spread it across tasks.
    """
    batch_tickers = stage(
        wanted.select(F.col("batch").alias("wanted_by"), "ticker").distinct()
    )
    return salted_join(
        batch_tickers, histories, ["ticker"], rows_per_task=_HISTORIES_PER_TASK
    )


def watchlist_correlations(
    bars: DataFrame, watchlist: DataFrame, min_days: int = 60
) -> DataFrame:
    """Compute the daily return correlation for each pair of tickers that share a watchlist.

    A pair needs ``min_days`` overlapping dates, over which both series have nonzero variance.
    The output has one row per pair, so it grows quadratically with watchlist size. Watchlists are
    split into small tiles, which are hashed into batches of bounded size. This mitigates skew from
    both very large lists and tickers on every list, and a batch receives each history only once.
    """
    histories, memberships, num_dates = _prepare_watchlist_histories(
        bars, watchlist, min_days
    )
    pairs = stage(_build_watchlist_pairs(memberships, _compute_block_size(num_dates)))

    num_batches = pairs.count() * num_dates // _CELLS_PER_BATCH + 1
    batched_pairs = pairs.withColumn("batch", F.pmod("home", F.lit(num_batches))).drop(
        "home"
    )
    batch_tickers = batched_pairs.select(
        "batch", F.explode(F.array(*_PAIR_KEY)).alias("ticker")
    )
    return (
        batched_pairs.groupBy("batch")
        .cogroup(
            replicate_histories_to_batches(batch_tickers, histories).groupBy(
                "wanted_by"
            )
        )
        .applyInPandas(
            kernels.correlate_pairs,
            "ticker_a string, ticker_b string, shared_lists long, batch long,"
            " common_days long, correlation double",
        )
        .where((F.col("common_days") >= min_days) & F.col("correlation").between(-1, 1))
        .drop("batch")
    )


def find_correlated_watchlist_pairs(
    bars: DataFrame,
    watchlist: DataFrame,
    min_correlation: float = 0.8,
    min_days: int = 60,
) -> DataFrame:
    """Find the :func:`watchlist_correlations` pairs at or above ``min_correlation``.

    Pairs are generated and filtered within their tile, so rejected pairs are never shuffled or
    stored. The result may contain duplicates.
    """
    histories, memberships, num_dates = _prepare_watchlist_histories(
        bars, watchlist, min_days
    )
    list_sizes = memberships.groupBy("list_id").count()
    num_ordered_pairs = (
        list_sizes.agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    )
    num_batches = num_ordered_pairs // 2 * num_dates // _CELLS_PER_BATCH + 1
    batch_id = F.pmod(F.xxhash64("list_id", *TILE), F.lit(num_batches))
    tiled = stage(
        with_tiles(memberships, ["list_id"], _compute_block_size(num_dates)).withColumn(
            "batch", batch_id
        )
    )

    def find_batch_pairs(
        tiles: pd.DataFrame, batch_histories: pd.DataFrame
    ) -> pd.DataFrame:
        return kernels.find_correlated_tile_pairs(
            tiles, batch_histories, min_correlation, min_days
        )

    return (
        tiled.groupBy("batch")
        .cogroup(replicate_histories_to_batches(tiled, histories).groupBy("wanted_by"))
        .applyInPandas(find_batch_pairs, "ticker_a string, ticker_b string")
    )


def comovement_clusters(prices: DataFrame, edges: DataFrame) -> DataFrame:
    """Cluster the tickers in ``prices`` by the connected components of ``edges``.

    Each cluster is identified by its first ticker. A ticker without edges is a singleton cluster.
    """
    labels = connected_components(edges).toDF("ticker", "cluster_ticker")
    cluster_sizes = labels.groupBy("cluster_ticker").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = (
        prices.select("ticker")
        .distinct()
        .join(labels, "ticker", "left")
        .withColumn("cluster_ticker", F.coalesce("cluster_ticker", "ticker"))
    )
    return salted_join(clustered, cluster_sizes, ["cluster_ticker"], "left").select(
        "ticker",
        "cluster_ticker",
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
