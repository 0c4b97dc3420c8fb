"""Scratch space in the shared directory configured by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet, so they survive executor loss.
The library uses a private subdirectory, which is deleted when the application exits.
"""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from barhouse.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


@functools.cache
def _create_private_dir(spark: SparkSession, parent: str) -> str:
    private_dir = f"{parent.rstrip('/')}/barhouse-{uuid.uuid4().hex}"
    fs, hadoop_path = files.locate(spark, private_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return private_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in scratch space."""
    parent = _active_scope.get() or _create_private_dir(spark, get_shared_dir(spark))
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to scratch files and return a DataFrame that reads them.

    This truncates lineage, snapshots rows derived from a table that is about to be rewritten,
    and gives the optimizer accurate size statistics before it picks a join strategy.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    rows.write.parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir)


def stage_and_observe(
    rows: DataFrame,
    stage_fn: Callable[[DataFrame], DataFrame] = stage,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and collect small aggregates during the write, avoiding extra jobs."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return stage_fn(rows.observe(observation, *metrics)), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged in the block when it exits, for long-running applications.

    DataFrames built inside the block must not be used after it.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _active_scope.set(scope_dir)
    try:
        yield
    finally:
        _active_scope.reset(token)
        fs, hadoop_path = files.locate(spark, scope_dir)
        fs.delete(hadoop_path, True)
