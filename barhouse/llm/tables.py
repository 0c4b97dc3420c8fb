"""Helpers to materialize intermediate results and pass a caller's columns through an operator."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from barhouse.sources.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space, read them back, and free upstream shuffle files.

    Shuffle cleanup after each query is a session-wide setting. It is enabled once, unless the
    session has already configured it.

    Joining to a materialized table is also safe against skew. Spark knows the table's size and
    broadcasts it only below the threshold. Above that, both sides are plain shuffles, so adaptive
    execution splits a hot key across many tasks, even if all its rows are identical.
    """
    return _write(rows, new_scratch_path(rows.sparkSession, "corpus"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the block's scratch data on exit. Yield a function to persist results beyond it."""
    result_dir = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        yield lambda rows: _write(rows, f"{result_dir}/{uuid.uuid4().hex}")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small config table as a literal in the plan, so reading it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    rows_array = F.from_json(
        F.lit(rows_json), ArrayType(row_type), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack_rows(rows: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct, so ``working_columns`` are added without name clashes."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(n) for n, c in working_columns.items())
    )


def unpack_rows(
    rows: DataFrame, /, *passthrough_names: str, **derived_columns: Column
) -> DataFrame:
    """Flatten the ``row`` struct and append the given columns, replacing any of the same name."""
    added_columns = {name: F.col(name) for name in passthrough_names} | derived_columns
    original_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in original_names),
        *(c.alias(n) for n, c in added_columns.items()),
    )
