"""Size checks for choosing between a plan optimized for small inputs and a scalable one.

The checks use file sizes from Spark's plan statistics, so they do not trigger a job. Input of
unknown size is treated as large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

TASK_BYTES_SETTING = "spark.barhouse.maxTaskInputBytes"
BROADCAST_BYTES_SETTING = "spark.barhouse.maxBroadcastInputBytes"

_DEFAULT_LIMITS = {TASK_BYTES_SETTING: 256 * 2**20, BROADCAST_BYTES_SETTING: 10 * 2**20}


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size, in bytes, of all sources that ``df`` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def has_known_size(df: DataFrame) -> bool:
    """Return whether all source sizes are known. Spark reports unknown sizes as Long.MaxValue."""
    return input_bytes(df) < 2**63 - 1


def _is_within_limit(df: DataFrame, config_key: str) -> bool:
    limit = int(df.sparkSession.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))
    return input_bytes(df) <= limit


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the whole input, and therefore any group in it, fits in a single task."""
    return _is_within_limit(df, TASK_BYTES_SETTING)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` can be broadcast, assuming it is no larger than its input."""
    return _is_within_limit(df, BROADCAST_BYTES_SETTING)
