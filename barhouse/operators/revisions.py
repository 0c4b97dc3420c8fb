"""Bar revision history (SCD Type 2), with a validity interval for each version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.ranking import position_by_range_partitions
from barhouse.operators.skew import split_hot_keys
from barhouse.schemas import BAR_FIELDS, BAR_KEY, FACT, REVISIONS


def price_revision_history(prices: DataFrame, rows_per_task: int = 50_000) -> DataFrame:
    """Return one row per load that changed a bar. The current version has a null ``valid_to``.

    Most bars have only a few loads and are versioned with a single window. Hot keys, loaded more
    than ``rows_per_task`` times, are range-partitioned across tasks instead.
    """
    loads = prices.select(
        *BAR_KEY,
        F.col("run_ts").alias("valid_from"),
        F.struct(*BAR_FIELDS).alias("bar"),
    )
    regular, hot = split_hot_keys(loads, BAR_KEY, rows_per_task)
    versions = _versions_by_window(regular)
    if hot is not None:
        versions = versions.unionByName(_versions_by_position(hot))
    return versions.select("*", "bar.*").select(*REVISIONS.names)


def _versions_by_window(loads: DataFrame) -> DataFrame:
    load_window = Window.partitionBy(*BAR_KEY).orderBy("valid_from")
    return (
        loads.withColumn(
            "repeats", F.col("bar").eqNullSafe(F.lag("bar").over(load_window))
        )
        .filter(~F.col("repeats"))
        .select(
            *loads.columns,
            F.row_number().over(load_window).alias("version"),
            F.lead("valid_from").over(load_window).alias("valid_to"),
        )
    )


def _with_offset_value(
    df: DataFrame, value_col: str, offset: int, output_col: str
) -> DataFrame:
    """Number each bar's rows by time and self-join to get ``value_col`` at a lead or lag offset."""
    numbered = position_by_range_partitions(df, BAR_KEY, ["valid_from"])
    shifted = numbered.select(
        *BAR_KEY,
        (F.col("position") - offset).alias("position"),
        F.col(value_col).alias(output_col),
    )
    return numbered.join(shifted, [*BAR_KEY, "position"], "left")


def _versions_by_position(loads: DataFrame) -> DataFrame:
    lagged = _with_offset_value(loads.distinct(), "bar", -1, "previous")
    changes = lagged.filter(~F.col("bar").eqNullSafe(F.col("previous"))).select(
        *loads.columns
    )
    return _with_offset_value(changes, "valid_from", 1, "valid_to").select(
        *loads.columns, F.col("position").cast("int").alias("version"), "valid_to"
    )


def prices_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the bars at ``as_of``, to reproduce a past report."""
    as_of_ts = F.lit(as_of)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_ts)
    return history.filter((F.col("valid_from") <= as_of_ts) & not_expired).select(
        *FACT.names
    )
