"""Stored tables that support full overwrites and merges."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from barhouse.functions.literals import isin_literals
from barhouse.operators import merge
from barhouse.operators.sizing import fits_broadcast, fits_one_task
from barhouse.operators.skew import skew_anti_join
from barhouse.schemas import BAR_KEY
from barhouse.sources.backlog import ChangeListener
from barhouse.sources.buckets import TickerBuckets
from barhouse.sources.partitions import Grain, PartitionStore
from barhouse.sources.scratch import stage_and_observe

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A keyed Parquet table, partitioned by the date or timestamp column ``dated_by``.

    A merge appends to insert-only partitions, rewrites those with updates or deletes and leaves
    the rest untouched. Use one writer at a time, and re-read the table after each write.
    All rows with the same key must have the same ``dated_by`` value.

    ``followers`` are the backlogs of downstream tables, which are notified of each change
    before it is written. For ``clustered_by`` and ``buckets`` see :class:`PartitionStore`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = BAR_KEY
    dated_by: str = "trade_date"
    grain: Grain = "month"
    followers: tuple[ChangeListener, ...] = ()
    clustered_by: str | None = None
    after_write: Callable[[PartitionStore], None] | None = None
    buckets: TickerBuckets | None = None

    @cached_property
    def partitions(self) -> PartitionStore:
        """The partition store backing this table."""
        layout = self.schema, self.dated_by, self.grain, self.clustered_by
        return PartitionStore(
            self.spark, self.path, *layout, self.after_write, self.buckets
        )

    def is_new(self) -> bool:
        """Return True until the first row has been written. A new table reads as empty."""
        return not self.partitions.any_exists()

    def is_empty(self) -> bool:
        """Return whether the table has no rows. Usually reads only the latest partition."""
        partitions = self.partitions
        return all(
            partitions.read([label]).isEmpty()
            for label in reversed(partitions.labels())
        )

    def is_on(self, days: Collection[date]) -> Column:
        """Build a predicate matching the given dates. ``dated_by`` must be a date column."""
        return isin_literals(self.dated_by, days)

    def read(self, since: date | None = None, before: date | None = None) -> DataFrame:
        """Read all rows, or those in ``[since, before)`` if ``dated_by`` is a date column."""
        labels, in_range = self.partitions.labels(), F.lit(True)
        if since is not None:
            labels = [
                label for label in labels if label >= self.partitions.label_of(since)
            ]
            in_range &= F.col(self.dated_by) >= since
        if before is not None:
            labels = [
                label for label in labels if label <= self.partitions.label_of(before)
            ]
            in_range &= F.col(self.dated_by) < before
        return self.partitions.read(labels).filter(in_range)

    def read_dates(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given dates. ``dated_by`` must be a date column."""
        labels = self.partitions.labels(
            among={self.partitions.label_of(day) for day in days}
        )
        return self.partitions.read(labels).filter(self.is_on(days))

    def read_near(self, batch_df: DataFrame) -> DataFrame:
        """Read the existing rows within the partitions and time range covered by ``batch_df``."""
        if self.is_new():
            return self.read()
        return self._read_extent(
            dict(zip(self._extent, batch_df.agg(*self._extent.values()).first()))
        )

    def latest(self) -> date | None:
        """Return the latest date in the table, read from the last non-empty partition."""
        for label in reversed(self.partitions.labels()):
            max_date = (
                self.partitions.read([label]).agg(F.max(self.dated_by)).first()[0]
            )
            if max_date is not None:
                return max_date
        return None

    def replace(self, df: DataFrame, in_date_order: bool = False) -> None:
        """Create or fully overwrite the table with ``df``, which may read from it.

        Set ``in_date_order`` to skip the shuffle when ``df`` is already ordered by date.
        """
        self._note_everything()
        df = df if in_date_order else self.partitions.gather(df)
        self.partitions.overwrite(self.partitions.labels(), df)

    def replace_dates(
        self, days: Collection[date], df: DataFrame, in_date_order: bool = False
    ) -> None:
        """Overwrite the given dates with ``df``, which may read from this table.

        A partition is rewritten only if it already has rows for one of those dates.
        """
        self._note_everything()
        partitions = self.partitions
        df = df if in_date_order else partitions.gather(df)
        existing_labels_df = self.read_dates(days).select(partitions.label).distinct()
        rewrite_labels = [label for (label,) in existing_labels_df.collect()]
        if not rewrite_labels:
            partitions.append(df)
            return
        if len(rewrite_labels) < len(
            partitions.labels(among=set(map(partitions.label_of, days)))
        ):
            df = partitions.stage(df)
            partitions.append(df.filter(~partitions.label.isin(rewrite_labels)))
            df = df.filter(partitions.label.isin(rewrite_labels))
        retained_df = partitions.read(rewrite_labels).filter(~self.is_on(days))
        partitions.overwrite(rewrite_labels, retained_df.unionByName(df))

    def delete_dates(self, days: Collection[date]) -> None:
        """Delete all rows for the given dates. Nothing is written if no rows match."""
        if not self.is_new():
            self.apply(self.read_dates(days).withColumn("action", F.lit(merge.DELETE)))

    def upsert(self, batch_df: DataFrame, update_if: Column | None = None) -> DataFrame:
        """Insert rows with new keys and replace all existing rows whose key matches the batch.

        ``update_if`` filters the updates and can reference existing values in the ``old`` struct.
        Returns the accepted rows in the format of :func:`merge.classify_upserts`.
        """
        upserts_df = merge.classify_upserts(*self._merge_sides(batch_df), self.key)
        if update_if is not None:
            upserts_df = upserts_df.filter(
                (F.col("action") == merge.INSERT) | update_if
            )
        return self.apply(upserts_df, only=F.col("changed"))

    def insert_missing(self, batch_df: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged."""
        self.apply(merge.new_rows(*self._merge_sides(batch_df), self.key))

    def apply(self, changes_df: DataFrame, only: Column | None = None) -> DataFrame:
        """Insert, update or delete each row by its ``action``, optionally filtered by ``only``.

        Returns the changes as a DataFrame that remains readable after the table is modified.
        """
        should_apply = F.lit(True) if only is None else only
        if self.is_new():
            self.replace(
                changes_df.filter(should_apply & (F.col("action") != merge.DELETE))
            )
            return changes_df
        label = self.partitions.label
        is_update_or_delete = F.col("action") != merge.INSERT
        changes_df, metrics = stage_and_observe(
            changes_df,
            self.partitions.stage,
            count=F.count_if(should_apply),
            touched=F.collect_set(F.when(should_apply, label)),
            altered=F.collect_set(F.when(should_apply & is_update_or_delete, label)),
        )
        logger.info("%s: %d rows change", self.path, metrics["count"])
        if metrics["count"]:
            self._commit(
                changes_df.filter(should_apply), metrics["touched"], metrics["altered"]
            )
        return changes_df

    def _note_everything(self) -> None:
        for listener in self.followers:
            listener.note_everything()

    @cached_property
    def _is_timed(self) -> bool:
        return isinstance(self.schema[self.dated_by].dataType, TimestampType)

    @cached_property
    def _extent(self) -> dict[str, Column]:
        """Aggregates for a batch's partitions and time range, in time-zone-safe epoch units."""
        epoch_time = (F.unix_micros if self._is_timed else F.unix_date)(self.dated_by)
        labels = F.collect_set(F.when(epoch_time.isNotNull(), self.partitions.label))
        return {"labels": labels, "first": F.min(epoch_time), "last": F.max(epoch_time)}

    def _read_extent(self, extent: dict[str, Any]) -> DataFrame:
        from_epoch = F.timestamp_micros if self._is_timed else F.date_from_unix_date
        min_time, max_time = (
            from_epoch(F.lit(extent[bound])) for bound in ("first", "last")
        )
        df = self.partitions.read(self.partitions.labels(among=extent["labels"]))
        return df.filter(F.col(self.dated_by).between(min_time, max_time))

    def _merge_sides(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the existing rows the batch could match, and the batch, evaluated only once."""
        batch_df = batch_df.select(*self.schema.names)
        if self.is_new():
            return self.read(), batch_df
        batch_df, extent = stage_and_observe(
            batch_df, self.partitions.stage, **self._extent
        )
        existing_df = self._read_extent(extent)
        if fits_broadcast(batch_df) and not fits_one_task(existing_df):
            existing_df = existing_df.join(
                F.broadcast(batch_df), list(self.key), "left_semi"
            )
        return existing_df, batch_df

    def _commit(
        self,
        changes_df: DataFrame,
        touched_labels: list[int],
        altered_labels: list[int],
    ) -> None:
        """Rewrite partitions in ``altered_labels`` and append to the rest of ``touched_labels``."""
        partitions = self.partitions
        action = F.col("action")
        for listener in self.followers:
            listener.note(changes_df)

        rewrite_labels = partitions.labels(among=altered_labels)
        needs_rewrite = partitions.label.isin(rewrite_labels)
        upserts_df = changes_df.filter(action != merge.DELETE).select(
            *self.schema.names
        )
        if rewrite_labels:
            removals_df = changes_df.filter(action != merge.INSERT)
            self._rewrite(rewrite_labels, removals_df, upserts_df.filter(needs_rewrite))
        if len(rewrite_labels) < len(touched_labels):
            partitions.append(partitions.gather(upserts_df.filter(~needs_rewrite)))

    def _rewrite(
        self, labels: list[int], removals_df: DataFrame, upserts_df: DataFrame
    ) -> None:
        """Rewrite partitions, dropping the keys in ``removals_df`` and adding ``upserts_df``.

        Retained rows are not shuffled if the table is bucketed, or if the existing data is
        large and the removals are small enough to broadcast.
        """
        existing_df = self.partitions.read(labels)
        retained_df = skew_anti_join(existing_df, removals_df, self.key)
        is_small_change = fits_broadcast(removals_df) and not fits_one_task(existing_df)
        if is_small_change or self.partitions.bucket_count():
            merged_df = retained_df.unionByName(self.partitions.gather(upserts_df))
        else:
            merged_df = self.partitions.gather(retained_df.unionByName(upserts_df))
        self.partitions.overwrite(labels, merged_df)
