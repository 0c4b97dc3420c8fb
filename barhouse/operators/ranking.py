"""Exact ranks and quantiles within groups of any size.

Each date has one row per ticker, so its size grows with the ticker universe. A window partitioned
by date would sort each date in a single task and limit parallelism to the number of dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.sizing import fits_one_task
from barhouse.sources.scratch import stage


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based rank in ``rank_col``.

    Spark pushes limits of up to 1,000 into each map task before the shuffle, so a large group
    is never shuffled in full to a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def sorted_report(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Stage and sort a result that is small but expensive to compute.

    A global sort reads its input twice, once to sample it and once to shuffle it. Staging avoids
    recomputing the input.
    """
    return stage(rows).orderBy(*order)


def needs_range_partitioning(rows: DataFrame) -> bool:
    """Check whether :func:`with_position` must range-partition, leaving rows sorted by group."""
    return not fits_one_task(rows)


def with_position(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    ``order`` should end with a tiebreaker, because tied rows cannot be split across tasks. If
    ``group_cols`` is empty, the entire input is numbered as one group.
    """
    if not group_cols or needs_range_partitioning(rows):
        return position_by_range_partitions(rows, group_cols, order)
    ordered_window = Window.partitionBy(*group_cols).orderBy(*order)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "position": F.row_number().over(ordered_window).cast("long"),
            "group_size": F.count("*").over(group_window),
        }
    )


def position_by_range_partitions(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Number rows within sorted range partitions, offset by the group's rows in earlier partitions.

    Intended for a bounded number of groups, such as dates. The offsets are broadcast: there is at
    most one per group plus one per shuffle partition, regardless of row count. Range boundaries
    come from a random sample, so the partitions are staged before being read twice. Use ``drop``
    to exclude sort-only columns from both the staged data and the result.
    """
    numbered = stage(
        rows.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
        .drop(*drop)
    )
    output_cols = [name for name in rows.columns if name not in drop]
    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("rows").over(group_window.orderBy("_slice")) - F.col("rows")
    offsets = (
        numbered.groupBy(*group_cols, "_slice")
        .agg(F.count("*").alias("rows"), F.min("_serial").alias("first_serial"))
        .select(
            F.struct(*group_cols, "_slice").alias("_piece"),
            (preceding_count + 1 - F.col("first_serial")).alias("_shift"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    join_condition = F.struct(*group_cols, "_slice") == F.col("_piece")
    return numbered.join(F.broadcast(offsets), join_condition).select(
        *output_cols,
        (F.col("_serial") + F.col("_shift")).alias("position"),
        "group_size",
    )


def quantile_by_position(value: str, quantile: float) -> Column:
    """Return an aggregate expression for the exact, linearly interpolated quantile of ``value``.

    The non-null values must have been numbered in ascending order by :func:`with_position`.
    Unlike Spark's ``percentile``, this buffers three numbers per group instead of every value.
    """
    index = F.when(F.isnotnull(value), quantile * (F.col("group_size") - 1))
    lower = F.max(F.when(F.col("position") == F.floor(index) + 1, F.col(value)))
    upper = F.max(F.when(F.col("position") == F.ceil(index) + 1, F.col(value)))
    return lower + (upper - lower) * F.max(index - F.floor(index))
