"""Tile large groups to distribute their pairwise comparisons across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.skew import salted_join
from barhouse.sources.scratch import stage

TILE = ("low_block", "high_block")


def with_tiles(df: DataFrame, group_cols: Sequence[str], block_size: int) -> DataFrame:
    """Hash each group's tickers into blocks and replicate each row to every tile of its ``block``.

    A tile is a pair of blocks, ``low_block <= high_block``, with at most about ``2 * block_size``
    rows. Any two tickers in a group are co-located in the tile formed by their blocks. A group
    that fits in one block forms a single tile and is not replicated.
    """
    large_groups = stage(
        df.groupBy(*group_cols)
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        salted_join(df, large_groups, group_cols, "left")
        .withColumn("block", F.pmod(F.xxhash64("ticker"), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            *df.columns,
            "block",
            F.least("block", "partner").alias("low_block"),
            F.greatest("block", "partner").alias("high_block"),
        )
    )
