"""Register stored tables in the session catalog so they can be queried with SQL.

No metastore is required; if the session has one, the entries persist across sessions. No data is
copied. An external table points at the existing partitions, and a read-only view over it exposes
the declared columns and turns any date filter into partition pruning.
"""

from __future__ import annotations

import posixpath
import re
from dataclasses import dataclass
from functools import cached_property

from barhouse.functions.literals import sql_literal
from barhouse.sources import files
from barhouse.sources.partitions import PartitionStore

_OWNER_COMMENT_PREFIX = "Kept by barhouse in "


@dataclass(frozen=True)
class CatalogTable:
    """A table partitioned by month or day, under its folder's name in a ``database``."""

    partitions: PartitionStore
    database: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z_][a-z0-9_]*", self.database):
            raise ValueError(f"{self.database!r} is not a plain lower-case name.")

    @property
    def name(self) -> str:
        """The qualified name to query."""
        return f"{self.database}.{posixpath.basename(self.partitions.path)}"

    def create(self) -> None:
        """Register the table and view, replacing existing ones only if barhouse created them."""
        sql = self.partitions.spark.sql
        schema = self.partitions.schema
        for name in (self.name, self._listing):
            if (
                comment := self._comment_of(name)
            ) is not None and _OWNER_COMMENT_PREFIX not in comment:
                raise ValueError(
                    f"{name} is taken by a table that is not a published one."
                )

        is_monthly = self.partitions.grain == "month"
        num_buckets = self.partitions.bucket_count()
        bucket_clause = (
            f" CLUSTERED BY (ticker) INTO {num_buckets} BUCKETS" if num_buckets else ""
        )
        sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        sql(f"DROP TABLE IF EXISTS {self._listing}")
        sql(
            f"CREATE TABLE {self._listing} ({schema.toDDL()}{', month INT' * is_monthly})"
            f" USING parquet PARTITIONED BY ({'month' if is_monthly else self.partitions.dated_by})"
            f"{bucket_clause}"
            f" LOCATION {sql_literal(self._location)} COMMENT {sql_literal(self._comment)}"
        )
        self._list_partitions()

    def catch_up(self) -> None:
        """Sync the catalog after a write, unless the entry is missing or points elsewhere."""
        if self._comment_of(self._listing) == self._comment:
            self._list_partitions()

    @property
    def _listing(self) -> str:
        return f"{self.name}_partitions"

    @cached_property
    def _location(self) -> str:
        return files.qualify_path(self.partitions.spark, self.partitions.path)

    @property
    def _comment(self) -> str:
        return _OWNER_COMMENT_PREFIX + self._location

    def _comment_of(self, name: str) -> str | None:
        catalog = self.partitions.spark.catalog
        return (
            (catalog.getTable(name).description or "")
            if catalog.tableExists(name)
            else None
        )

    def _list_partitions(self) -> None:
        spark = self.partitions.spark
        labels = self.partitions.labels()
        if labels:
            partition_specs = " ".join(map(self._partition, labels))
            spark.sql(
                f"ALTER TABLE {self._listing} ADD IF NOT EXISTS {partition_specs}"
            )
        spark.catalog.refreshTable(self._listing)
        comment = sql_literal(self._comment)
        spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} COMMENT {comment} AS {self._query(labels)}"
        )

    def _partition(self, label: int) -> str:
        grain = self.partitions.grain
        day = sql_literal(self.partitions.days_of(label)[0])
        spec = (
            f"month = {label}"
            if grain == "month"
            else f"{self.partitions.dated_by} = {day}"
        )
        return f"PARTITION ({spec}) LOCATION {sql_literal(f'{self._location}/{grain}={label}')}"

    def _query(self, labels: list[int]) -> str:
        """Build the view query, joining monthly tables to a calendar for partition pruning.

        Spark cannot infer the month partition from a date filter. The filter propagates to the
        calendar instead, whose months then prune the partitions.
        """
        columns = ", ".join(self.partitions.schema.names)
        date_col = self.partitions.dated_by
        if self.partitions.grain != "month" or not labels:
            return f"SELECT {columns} FROM {self._listing}"
        first_day = self.partitions.days_of(labels[0])[0]
        last_day = self.partitions.days_of(labels[-1])[-1]
        return f"""
            WITH dates AS (
                SELECT date_add({sql_literal(first_day)}, int(id)) AS day
                FROM range(0, {(last_day - first_day).days + 1}, 1, 1)
            ),
            calendar AS (SELECT day, year(day) * 100 + month(day) AS label FROM dates)
            SELECT /*+ BROADCAST(calendar) */ {columns}
            FROM {self._listing} LEFT SEMI JOIN calendar ON {date_col} = day AND month = label
        """
