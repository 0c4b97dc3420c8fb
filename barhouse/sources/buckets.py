"""Bucketed, sorted Parquet storage that Spark can group or join by key without a shuffle."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barhouse.functions.literals import sql_literal
from barhouse.operators.dedupe import current_bars_by_ticker
from barhouse.operators.sizing import fits_broadcast, has_known_size, input_bytes
from barhouse.schemas import BAR_KEY
from barhouse.sources import files
from barhouse.sources.scratch import new_scratch_path

NUM_BUCKETS_CONF = "spark.barhouse.tickerBuckets"

_BYTES_PER_BUCKET = 64 * 2**20

# About a million bars, so one task can sort the corresponding rows of all models in memory.
_PRICE_BYTES_PER_BUCKET = 16 * 2**20

_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def write_buckets(
    rows: DataFrame, folder: str, buckets: int, order: Sequence[str]
) -> None:
    """Overwrite ``folder`` with ``rows``, bucketed by ``order[0]`` and sorted by ``order``.

    Input already partitioned by that column into ``buckets`` partitions yields one file per bucket.
    """
    with _temp_table_name(rows.sparkSession) as table_name:
        writer = rows.write.bucketBy(buckets, order[0]).sortBy(*order).mode("overwrite")
        writer.saveAsTable(
            table_name, "parquet", path=files.qualify_path(rows.sparkSession, folder)
        )


def append_buckets(
    rows: DataFrame, folder: str, buckets: int, order: Sequence[str]
) -> None:
    """Append ``rows`` as new files. ``folder`` must be new or have the same bucketing."""
    with _temp_bucketed_table(
        rows.sparkSession, folder, rows.schema, buckets, order
    ) as table_name:
        rows.write.insertInto(table_name)


def read_buckets(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    buckets: int,
    order: Sequence[str],
) -> DataFrame:
    """Read bucketed data written by this or any other Spark application."""
    with _temp_bucketed_table(spark, folder, schema, buckets, order) as table_name:
        return spark.table(table_name)


def write_by_ticker(
    rows: DataFrame,
    folder: str,
    buckets: int,
    options: Mapping[str, object],
    partitioned_by: str | None = None,
    mode: str = "append",
) -> None:
    """Write ``rows`` into sorted buckets by ticker. ``partitioned_by`` must be the last column."""
    table_spec = (
        rows.schema,
        buckets,
        _get_key_columns(rows.schema),
        options,
        partitioned_by,
    )
    with _temp_bucketed_table(rows.sparkSession, folder, *table_spec) as table_name:
        rows.write.mode(mode).insertInto(table_name)


def read_by_ticker(
    spark: SparkSession, folders: str, schema: StructType, buckets: int
) -> DataFrame:
    """Read data bucketed by ticker from the directories matching a glob pattern.

    By default Spark would reshuffle it for a join on ticker and date. To avoid that, this disables
    ``spark.sql.requireAllClusterKeysForCoPartition`` unless the session has set it explicitly.
    The setting affects query plans only, not results.
    """
    if spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_CONF, None) is None:
        spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")
    df = read_buckets(spark, folders, schema, buckets, _get_key_columns(schema))
    # Spark 4.1 treats a union of unfiltered scans as bucketed but does not align their buckets.
    # Any filter, even an always-true one, makes it use the union that does align them.
    return df.filter(F.isnull("ticker") | F.isnotnull("ticker"))


def _get_key_columns(schema: StructType) -> list[str]:
    return [name for name in BAR_KEY if name in schema.names]


def stage_by_ticker(bars: DataFrame) -> DataFrame:
    """Materialize bars in scratch buckets so window functions can share one shuffle and sort."""
    spark = bars.sparkSession
    num_buckets = _estimate_num_buckets(bars)
    folder = new_scratch_path(spark, "histories")
    write_buckets(bars.repartition(num_buckets, "ticker"), folder, num_buckets, BAR_KEY)
    return read_buckets(spark, folder, bars.schema, num_buckets, BAR_KEY)


def _estimate_num_buckets(
    rows: DataFrame, bytes_per_bucket: int = _BYTES_PER_BUCKET
) -> int:
    spark = rows.sparkSession
    buckets_by_size = math.ceil(input_bytes(rows) / bytes_per_bucket)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(buckets_by_size, spark.sparkContext.defaultParallelism), max_buckets)


@contextmanager
def _temp_bucketed_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    buckets: int,
    order: Sequence[str],
    options: Mapping[str, object] | None = None,
    partitioned_by: str | None = None,
) -> Iterator[str]:
    clauses = ""
    if options:
        pairs = (
            f"{sql_literal(key)} {sql_literal(str(value))}"
            for key, value in options.items()
        )
        clauses += f" OPTIONS ({', '.join(pairs)})"
    if partitioned_by:
        clauses += f" PARTITIONED BY (`{partitioned_by}`)"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet{clauses}"
            f" CLUSTERED BY ({order[0]}) SORTED BY ({', '.join(order)}) INTO {buckets} BUCKETS"
            f" LOCATION {sql_literal(files.qualify_path(spark, folder))}"
        )
        yield table_name


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external, so dropping it
    keeps the data files.
    """
    table_name = f"barhouse_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class TickerBuckets:
    """The ticker bucket count shared by a set of tables, stored in a marker file under ``root``.

    Each ticker maps to the same bucket in all of them, so per-ticker windows, merges and joins
    between the tables need no shuffle.
    """

    spark: SparkSession
    root: str

    def count(self) -> int:
        """Return the number of buckets, or 0 if the tables are not bucketed."""
        return int(
            next(files.iter_path_suffixes(self.spark, f"{self.root}/_BUCKETS_"), 0)
        )

    def start(self, initial_load: DataFrame) -> None:
        """Initialize the bucket count. Call this before writing any of the tables.

        Uses ``NUM_BUCKETS_CONF`` if set. Otherwise the count is estimated from ``initial_load``,
        and a load that is small or of unknown size leaves the tables unbucketed.
        """
        num_buckets = self.spark.conf.get(NUM_BUCKETS_CONF, None)
        if (
            num_buckets is None
            and has_known_size(initial_load)
            and not fits_broadcast(initial_load)
        ):
            num_buckets = _estimate_num_buckets(initial_load, _PRICE_BYTES_PER_BUCKET)
        if num_buckets is not None and int(num_buckets) > 0:
            files.touch(self.spark, f"{self.root}/_BUCKETS_{int(num_buckets)}")


@dataclass(frozen=True)
class BucketedBars:
    """A bucketed copy of a price table's current bars, with each ticker in one sorted file.

    It is a change listener on that table, so any change marks it stale until it is rebuilt.
    Spark skips the sort as well as the shuffle if the session enables
    ``spark.sql.legacy.bucketedTableScan.outputOrdering``, as the library's own session does.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def is_current(self) -> bool:
        """Return True if the copy was fully written and no price has changed since."""
        return self._buckets() > 0 and not files.exists(
            self.spark, f"{self.path}/_OUTDATED"
        )

    def note(self, changes: DataFrame) -> None:
        """Mark the whole copy as stale, regardless of which bars are about to change."""
        self.note_everything()

    def note_everything(self) -> None:
        """Mark the copy as stale because any bar may be about to change."""
        if self.is_current():
            files.touch(self.spark, f"{self.path}/_OUTDATED")

    def replace(self, prices: DataFrame) -> None:
        """Rebuild the copy from stored ``prices``, deduplicating and bucketing in one shuffle."""
        num_buckets = _estimate_num_buckets(prices)
        bars = current_bars_by_ticker(prices.to(self.schema), partitions=num_buckets)
        write_buckets(bars, self.path, num_buckets, BAR_KEY)
        files.touch(self.spark, f"{self.path}/_BUCKETS_{num_buckets}")

    def read(self) -> DataFrame:
        """Return the bars from the last rebuild, or an empty DataFrame if there is none."""
        if not (num_buckets := self._buckets()):
            return files.create_empty_df(self.spark, self.schema)
        return read_buckets(self.spark, self.path, self.schema, num_buckets, BAR_KEY)

    def _buckets(self) -> int:
        return int(
            next(files.iter_path_suffixes(self.spark, f"{self.path}/_BUCKETS_"), 0)
        )
