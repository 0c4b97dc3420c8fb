"""Data skew handling: hot key detection, repartitioning and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.sizing import fits_broadcast

ROWS_PER_TASK = 1_000_000

# Any key outside the top 10,000 holds under 1/10,000 of the rows and needs no skew handling.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_TASK = 100


def fan_out(df: DataFrame, *key: str) -> DataFrame:
    """Repartition ahead of a row explosion, using an explicit count that Spark will not coalesce.

    Adaptive query execution sizes partitions by a join's input, so it would use too few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def find_hot_keys(
    df: DataFrame, key: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return the keys exceeding ``rows_per_task`` with their salt counts (``_parts``), or None.

    Row counts are estimated from a sample, since they only affect partitioning, never
    the result. At most 10,000 keys are returned, with a broadcast hint.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    hot_keys = (
        df.select(*key)
        .sample(fraction, seed=0)
        .groupBy(*key)
        .agg(F.ceil(F.count("*") / (fraction * rows_per_task)).alias("_parts"))
        .filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"))
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        F.broadcast(df.sparkSession.createDataFrame(hot_keys))
        if len(hot_keys)
        else None
    )


def split_hot_keys(
    df: DataFrame, key: Sequence[str], rows_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed rows and hot-key rows. The latter is None if no key is hot."""
    hot_keys = find_hot_keys(df, key, rows_per_task)
    if hot_keys is None:
        return df, None
    return df.join(hot_keys, list(key), "left_anti"), df.join(
        hot_keys, list(key), "left_semi"
    )


def skew_anti_join(
    df: DataFrame,
    exclusions: DataFrame,
    key: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Anti-join without shuffling hot-key rows, even if they are exact duplicates."""
    key = list(key)
    if fits_broadcast(exclusions):
        return df.join(F.broadcast(exclusions), key, "left_anti")
    hot_keys = find_hot_keys(df, key, rows_per_task)
    if hot_keys is None:
        return df.join(exclusions, key, "left_anti")
    non_skewed = df.join(hot_keys, key, "left_anti").join(exclusions, key, "left_anti")
    hot_exclusions = F.broadcast(
        exclusions.join(hot_keys, key, "left_semi").select(*key).distinct()
    )
    return non_skewed.unionByName(
        df.join(hot_keys, key, "left_semi").join(hot_exclusions, key, "left_anti")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` with few rows per key.

    The lookup is broadcast if it is small enough. Otherwise each hot key is salted into groups of
    about ``rows_per_task`` rows, and its lookup rows are replicated for every salt value. The salt
    is a hash of the row, so it is deterministic across task retries. Deduplicate first, since
    exact duplicates all get the same salt.

    ``how`` must be ``inner`` or a left join type. If ``df`` is expensive to compute, pass an
    upstream DataFrame as ``sample_from`` to use for hot key detection.
    """
    key = list(key)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)

    hot_keys = find_hot_keys(
        df if sample_from is None else sample_from, key, rows_per_task
    )
    if hot_keys is None:
        return df.join(lookup, key, how)

    num_salts = F.coalesce("_parts", F.lit(1))
    salted_df = (
        df.join(hot_keys, key, "left")
        .withColumn("_part", F.pmod(F.xxhash64(*df.columns), num_salts))
        .drop("_parts")
    )
    replicated_lookup = (
        lookup.join(hot_keys, key, "left")
        .withColumn("_part", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_parts")
    )
    salted_key = [*key, "_part"]
    return (
        fan_out(salted_df, *salted_key)
        .join(replicated_lookup, salted_key, how)
        .drop("_part")
    )
