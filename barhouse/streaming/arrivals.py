"""A streaming source for Parquet files, and a helper to replay historical data through it."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barhouse.operators.sizing import input_bytes
from barhouse.sources.scratch import new_scratch_path, scratch_scope


@dataclass(frozen=True)
class Arrivals:
    """The landing directory and checkpoint location for a single stream.

    With ``poll_seconds`` the stream keeps running. Otherwise it processes the available files
    and stops, resuming from the checkpoint on restart. A micro-batch holds at most
    ``bytes_per_batch``, regardless of how file sizes vary, or else a single larger file.
    """

    folder: str
    checkpoint: str
    bytes_per_batch: int = 16 * 2**30
    poll_seconds: int | None = None

    def start(
        self,
        spark: SparkSession,
        schema: StructType,
        process_batch: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch. A batch may be replayed after a failure."""

        def process_with_cleanup(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope(spark):
                process_batch(batch_df)

        writer = (
            spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", self.bytes_per_batch)
            # By default Spark would skip a new file whose modification time is over a week old.
            .option("maxFileAge", "36500d")
            .parquet(self.folder)
            .writeStream.foreachBatch(process_with_cleanup)
            .option("checkpointLocation", self.checkpoint)
        )
        if self.poll_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.poll_seconds} seconds").start()


def replay(history_df: DataFrame, arrival_col: str, num_batches: int = 3) -> Arrivals:
    """Write historical rows to scratch space in arrival order and return a source for them."""
    spark = history_df.sparkSession
    landing_dir = new_scratch_path(spark, "arrivals")
    arrival_time = F.unix_seconds(arrival_col)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = history_df.select(arrival_time.alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    bounds = [-math.inf, *sorted(set(quantiles)), math.inf]
    cumulative_bytes = [0]
    for start, end in pairwise(bounds):
        history_df.filter((arrival_time >= start) & (arrival_time < end)).write.mode(
            "append"
        ).parquet(landing_dir)
        cumulative_bytes.append(
            input_bytes(spark.read.schema(history_df.schema).parquet(landing_dir))
        )

    max_batch_bytes = max(
        after - before for before, after in pairwise(cumulative_bytes)
    )
    return Arrivals(
        landing_dir,
        new_scratch_path(spark, "progress"),
        min(max_batch_bytes, Arrivals.bytes_per_batch),
    )
