"""Tracking of upstream changes that a derived table has not yet processed."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from barhouse.schemas import CHANGE_LOG
from barhouse.sources import files


class ChangeListener(Protocol):
    """A downstream consumer of a table, notified of each change before it is written."""

    def note(self, changes: DataFrame) -> None:
        """Record that the bars in ``changes`` are about to change."""

    def note_everything(self) -> None:
        """Record that any bar may be about to change."""


@dataclass(frozen=True)
class ChangeLog:
    """Write-ahead log of the bar keys inserted, updated or deleted upstream.

    An entry is written before the change it describes and cleared only after the derived table
    has caught up. If a job stops in between, the entry remains for the next refresh.
    """

    spark: SparkSession
    path: str

    @property
    def _everything_marker(self) -> str:
        return f"{self.path}/_EVERYTHING"

    def covers_everything(self) -> bool:
        """Return True if the derived table was never fully built or has been invalidated."""
        log_exists = files.exists(self.spark, self.path)
        return not log_exists or files.exists(self.spark, self._everything_marker)

    def note(self, changes: DataFrame) -> None:
        """Record that the bars in ``changes`` are about to change."""
        if not self.covers_everything():
            changes.select(*CHANGE_LOG.names).write.mode("append").parquet(self.path)

    def note_everything(self) -> None:
        """Invalidate the whole derived table because any bar may be about to change."""
        if not self.covers_everything():
            files.touch(self.spark, self._everything_marker)

    def entries(self) -> DataFrame:
        """Return one ``ticker, trade_date`` row per logged change."""
        return files.read_or_empty(self.spark, self.path, CHANGE_LOG)

    def is_empty(self) -> bool:
        """Return True if the log has no entries."""
        return self.entries().isEmpty()

    def is_caught_up(self) -> bool:
        """Return True if the derived table is known to be up to date."""
        return not self.covers_everything() and self.is_empty()

    def clear(self) -> None:
        """Truncate the log, marking the derived table as up to date."""
        files.write_empty(self.spark, self.path, CHANGE_LOG)
