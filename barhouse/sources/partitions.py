"""Parquet datasets partitioned by month, day or hour."""

from __future__ import annotations

import calendar
import posixpath
import secrets
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Literal, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from barhouse.functions.clock import utc_date, utc_second_of_day
from barhouse.sources import files, scratch
from barhouse.sources.buckets import TickerBuckets, read_by_ticker, write_by_ticker

Grain = Literal["month", "day", "hour"]

# A label is a partition value: a prefix of the UTC hour as yyyyMMddHH, e.g. 2026062214.
_GRAIN_DIVISORS = {"month": 10_000, "day": 100, "hour": 1}

# Parquet data skipping works per row group, so clustered tables use small row groups.
ROWS_PER_GROUP = 50_000

_COMPRESSION_OPTIONS = {"compression": "zstd"}

_Number = TypeVar("_Number", int, Column)


def _encode_partition_value(
    year: _Number, month: _Number, day: _Number, hour: _Number | int
) -> _Number:
    return ((year * 100 + month) * 100 + day) * 100 + hour


def _build_partition_glob(labels: Collection[int]) -> str:
    return "{" + ",".join(map(str, labels)) + "}"


class InterruptedWriteError(RuntimeError):
    """Raised when a partition is missing because a write staged it but did not commit it."""


@dataclass(frozen=True)
class PartitionStore:
    """Reads and writes a Parquet dataset whose partitions are derived from ``dated_by``.

    Spark commits files only after every task has succeeded, so a failed write raises and leaves
    the dataset unchanged. The commit itself is not atomic. A partially committed dataset
    raises :class:`InterruptedWriteError` rather than returning incomplete data.

    Files are sorted by date unless ``clustered_by`` is set. They are then sorted by that column
    and include Bloom filters on it, so a selective scan skips most of each file.
    With ``buckets``, each file holds one ticker bucket and is sorted by ticker and date.
    """

    spark: SparkSession
    path: str
    schema: StructType
    dated_by: str
    grain: Grain
    clustered_by: str | None = None
    after_write: Callable[[PartitionStore], None] | None = None
    buckets: TickerBuckets | None = None

    def bucket_count(self) -> int:
        """Return the number of ticker buckets per partition, or 0 if not bucketed."""
        return 0 if self.buckets is None else self.buckets.count()

    @cached_property
    def label(self) -> Column:
        """The partition label expression. Null dates map to the partition of ``date.min``."""
        time_col = F.col(self.dated_by)
        day, hour = time_col, 0
        if isinstance(self.schema[self.dated_by].dataType, TimestampType):
            day = utc_date(time_col)
            hour = F.floor(utc_second_of_day(time_col) / 3600)
        digits = _encode_partition_value(
            F.year(day).cast("long"), F.month(day), F.dayofmonth(day), hour
        )
        return F.greatest(
            F.floor(digits / _GRAIN_DIVISORS[self.grain]),
            F.lit(self.label_of(date.min)),
        )

    def label_of(self, day: date) -> int:
        """Return the label of the partition containing the start of ``day``."""
        return (
            _encode_partition_value(day.year, day.month, day.day, 0)
            // _GRAIN_DIVISORS[self.grain]
        )

    def days_of(self, label: int) -> list[date]:
        """Return the dates covered by a partition."""
        digits = f"{label * _GRAIN_DIVISORS[self.grain]:010}"
        year = int(digits[:4])
        month = int(digits[4:6])
        day = int(digits[6:8])
        days = [day] if day else range(1, calendar.monthrange(year, month)[1] + 1)
        return [date(year, month, day) for day in days]

    def days(self) -> set[date]:
        """Return the dates covered by the existing partitions."""
        return {day for label in self.labels() for day in self.days_of(label)}

    def labels(self, among: Collection[int] | None = None) -> list[int]:
        """List existing partition labels, oldest first, optionally restricted to ``among``."""
        pattern = "*" if among is None else _build_partition_glob(among)
        return sorted(int(path.rpartition("=")[2]) for path in self._existing(pattern))

    def any_exists(self) -> bool:
        """Return whether at least one partition exists."""
        return any(self._existing("*"))

    def read(self, labels: Collection[int]) -> DataFrame:
        """Read the given partitions, which must exist, without listing files in the others."""
        if not labels:
            return files.create_empty_df(self.spark, self.schema)
        if num_buckets := self.bucket_count():
            return read_by_ticker(
                self.spark,
                self._folder(_build_partition_glob(labels)),
                self.schema,
                num_buckets,
            )
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, labels))

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so small partitions get one file and large ones are split across tasks.

        With bucketing, each task gets one bucket. Spark skips the shuffle if the rows are
        already partitioned that way.
        """
        if num_buckets := self.bucket_count():
            return rows.select(*self.schema.names).repartition(num_buckets, "ticker")
        labelled_df = rows.select(*self.schema.names, self.label.alias(self.grain))
        return labelled_df.hint("rebalance", self.grain).drop(self.grain)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage rows with this dataset's bucketing, if any, so joins against it avoid a shuffle."""
        if not (num_buckets := self.bucket_count()):
            return scratch.stage(rows)
        staging_dir = scratch.new_scratch_path(self.spark, "stage")
        write_by_ticker(
            rows.repartition(num_buckets, "ticker"),
            staging_dir,
            num_buckets,
            _COMPRESSION_OPTIONS,
        )
        return read_by_ticker(rows.sparkSession, staging_dir, rows.schema, num_buckets)

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files."""
        self._write(rows, "append")
        self._announce()

    def overwrite(self, labels: Collection[int], rows: DataFrame) -> None:
        """Overwrite the given existing partitions with ``rows``, which may read from this dataset.

        Dynamic partition overwrite skips partitions that receive no rows. Any partition that
        still has its old files after the write is therefore truncated explicitly.
        """
        partition_dirs = [self._folder(label) for label in labels]
        old_files = [
            next(files.glob_paths(self.spark, f"{path}/*"), None)
            for path in partition_dirs
        ]
        self._write(rows, "overwrite")
        for path, old_file in zip(partition_dirs, old_files):
            if old_file is not None and files.exists(self.spark, old_file):
                files.write_empty(self.spark, path, self.schema)
        self._announce()

    def recover(self) -> None:
        """Restore missing partitions from staging after an application was killed mid-commit."""
        for staged_path, target_path in self._stranded():
            files.move(self.spark, staged_path, target_path)
        self._announce()

    def _announce(self) -> None:
        if self.after_write is not None:
            self.after_write(self)

    def _write(self, rows: DataFrame, mode: str) -> None:
        sort_cols = [self.dated_by]
        data_skipping_options = {}
        if self.clustered_by is not None:
            sort_cols.insert(0, self.clustered_by)
            data_skipping_options = {
                f"parquet.bloom.filter.enabled#{self.clustered_by}": True,
                f"parquet.bloom.filter.expected.ndv#{self.clustered_by}": ROWS_PER_GROUP,
                "parquet.block.row.count.limit": ROWS_PER_GROUP,
            }
        options = {
            **_COMPRESSION_OPTIONS,
            **data_skipping_options,
            "partitionOverwriteMode": "dynamic",
            # With the default attempt ID, an append would also commit files left by a killed job.
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
        }
        rows = (
            rows.select(*self.schema.names)
            .to(self.schema)
            .withColumn(self.grain, self.label)
        )
        if num_buckets := self.bucket_count():
            write_by_ticker(rows, self.path, num_buckets, options, self.grain, mode)
        else:
            writer = rows.sortWithinPartitions(self.grain, *sort_cols).write.mode(mode)
            writer.options(**options).partitionBy(self.grain).parquet(self.path)

    def _existing(self, pattern: str) -> Iterator[str]:
        if any(self._stranded()):
            raise InterruptedWriteError(
                f"{self.path} is halfway through a write; run 'recover'."
            )
        return files.glob_paths(self.spark, self._folder(pattern))

    def _stranded(self) -> Iterator[tuple[str, str]]:
        """Yield the staged and target paths of fully staged partitions missing from the dataset."""
        for marker in files.glob_paths(
            self.spark, f"{self.path}/.spark-staging-*/_SUCCESS"
        ):
            for staged_path in files.glob_paths(
                self.spark, f"{posixpath.dirname(marker)}/{self.grain}=*"
            ):
                target_path = f"{self.path}/{posixpath.basename(staged_path)}"
                if not files.exists(self.spark, target_path):
                    yield staged_path, target_path

    def _folder(self, label: int | str) -> str:
        return f"{self.path}/{self.grain}={label}"
