"""Storage locations, keys and partitioning of the warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barhouse import schemas
from barhouse.operators.summaries import MONTH_KEY
from barhouse.sources import files
from barhouse.sources.backlog import ChangeLog
from barhouse.sources.buckets import BucketedBars, TickerBuckets
from barhouse.sources.catalog import CatalogTable
from barhouse.sources.partitions import Grain, PartitionStore
from barhouse.sources.scratch import scratch_scope
from barhouse.sources.snapshot import Snapshot
from barhouse.sources.table import Table

DATABASE = "analytics"

_Arguments = ParamSpec("_Arguments")


class Warehouse:
    """The tables under one root directory. Each table is created on its first write.

    Changes flow from ``prices`` to ``fact``, and from there to ``metrics`` and ``mart``. Setting
    ``strict_mart`` excludes rows with a null volatility or volume baseline; rebuild the mart
    after changing this setting. The data under ``state`` exists only to avoid scanning the full
    history, and is rebuilt if missing.

    An update rewrites its whole partition. Partitions are monthly unless the warehouse was created
    with a daily ``grain``. The grain is persisted with the tables and need not be passed again.
    The number of ticker ``buckets`` shared by the fact table and the models is also persisted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        strict_mart: bool = False,
        grain: Grain | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.strict_mart = strict_mart
        self.grain = self._settle_grain(grain)
        self.buckets = TickerBuckets(spark, self.root)

        self.fact_backlog = self._backlog("fact")
        self.corrections_backlog = self._backlog("corrections")
        self.metrics_backlog = self._backlog("metrics")
        self.mart_backlog = self._backlog("mart")
        self.summaries_backlog = self._backlog("summaries")
        self.catch_up_progress = f"{self.root}/progress/catch_up"

        self.tails = Snapshot(spark, f"{self.root}/state/tails", schemas.LOOKBACK_STATE)
        self.unlisted_features = self._table(
            "state/unlisted_features", schemas.FEATURES, buckets=self.buckets
        )
        self.histories = BucketedBars(
            spark, f"{self.root}/state/histories", schemas.STOCK_PRICES
        )
        self.summaries = self._table(
            "state/month_summaries",
            schemas.MONTH_SUMMARIES,
            key=MONTH_KEY,
            dated_by="month_start",
            grain="month",
        )

        publishable_table = partial(self._table, after_write=self._update_names)
        clustered_table = partial(publishable_table, clustered_by="ticker")
        price_backlogs = (
            self.fact_backlog,
            self.corrections_backlog,
            self.summaries_backlog,
        )
        self.prices = clustered_table(
            "stock_prices",
            schemas.STOCK_PRICES,
            followers=(*price_backlogs, self.histories),
        )
        model_backlogs = self.metrics_backlog, self.mart_backlog
        self.fact = clustered_table(
            "fact_stock_daily",
            schemas.FACT,
            followers=model_backlogs,
            buckets=self.buckets,
        )
        self.metrics = publishable_table(
            "stock_daily_metrics", schemas.METRICS, buckets=self.buckets
        )
        self.mart = publishable_table(
            "mart_stock_features", schemas.MART, buckets=self.buckets
        )
        self.adjusted_prices = self._table(
            "split_adjusted_prices", schemas.ADJUSTED_PRICES
        )
        self.revisions = self._table(
            "price_revisions", schemas.REVISIONS, key=(*schemas.BAR_KEY, "version")
        )

        feed_table = partial(self._table, dated_by="fetched_at")
        self.accepted_bars = feed_table(
            "accepted_bars", schemas.VENDOR_BARS, key=("bar_id",)
        )
        self.rejected_bars = feed_table(
            "quarantine/bars", schemas.REJECTED_BARS, key=("bar_id",)
        )
        self.rejected_frames = feed_table(
            "quarantine/frames", schemas.VENDOR_FRAMES, key=("frame_id",)
        )
        self.rejected_frame_bars = feed_table(
            "quarantine/frame_bars",
            schemas.REJECTED_FRAME_BARS,
            key=("frame_id", "ticker"),
        )
        self.failed_prices = self._table(
            "quarantine/prices", schemas.FAILED_PRICES, key=(*schemas.BAR_KEY, "run_ts")
        )

        self.skipped_tickers = self._table(
            "reports/skipped_tickers",
            schemas.SKIPPED_TICKERS,
            key=("run_id", "run_ts", *schemas.BAR_KEY),
            dated_by="run_ts",
        )
        self.load_exceptions = self._table(
            "reports/load_exceptions", schemas.LOAD_EXCEPTIONS, key=("bar_id",)
        )
        self.quality_reports = self._table(
            "reports/quality",
            schemas.QUALITY_REPORTS,
            key=("checked_on", "test_name"),
            dated_by="checked_on",
        )

    def settle_buckets(self, prices: DataFrame) -> int:
        """Return the ticker bucket count (0 if unbucketed), sized from the first ``prices`` loaded.

        Daily partitions are too small to bucket.
        """
        tables = self.fact, self.metrics, self.mart, self.unlisted_features
        if (
            self.grain == "month"
            and not self.buckets.count()
            and all(map(Table.is_new, tables))
        ):
            self.buckets.start(prices)
        return self.buckets.count()

    def publish(self, database: str = DATABASE) -> list[str]:
        """Register the price and model tables in the catalog, and sync them on every later write.

        The setting is persisted with the tables, so it applies to any writer sharing the catalog.
        """
        table_names = self.attach(database)
        files.touch(self.spark, f"{self.root}/_PUBLISHED_IN_{database}")
        return table_names

    def attach(self, database: str = DATABASE) -> list[str]:
        """Register the tables in this session's catalog and return their qualified names.

        Safe for read-only consumers to call.
        """
        tables = self.prices, self.fact, self.metrics, self.mart
        catalog_tables = [CatalogTable(table.partitions, database) for table in tables]
        for catalog_table in catalog_tables:
            catalog_table.create()
        return [catalog_table.name for catalog_table in catalog_tables]

    def recover(self) -> None:
        """Restore every table to a readable state after an application was killed mid-write.

        Call this only when there are no active writers, then rerun the interrupted job.
        """
        for table in vars(self).values():
            if isinstance(table, Table):
                table.partitions.recover()

    def _update_names(self, partitions: PartitionStore) -> None:
        for database in files.iter_path_suffixes(
            self.spark, f"{self.root}/_PUBLISHED_IN_"
        ):
            CatalogTable(partitions, database).catch_up()

    def _settle_grain(self, requested: Grain | None) -> Grain:
        marker_path = f"{self.root}/_PARTITIONED_BY_DAY"
        stored = "day" if files.exists(self.spark, marker_path) else "month"
        if requested in (None, stored):
            return stored
        if requested != "day" or any(files.glob_paths(self.spark, f"{self.root}/*")):
            raise ValueError(
                f"{self.root} is partitioned by {stored}, not by {requested}."
            )
        files.touch(self.spark, marker_path)
        return requested

    def _table(self, name: str, schema: StructType, **options) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            **{"grain": self.grain, **options},
        )

    def _backlog(self, name: str) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.root}/progress/{name}_backlog")


Job = Callable[Concatenate[Warehouse, _Arguments], None]


def frees_scratch(job: Job[_Arguments]) -> Job[_Arguments]:
    """Decorate a job to delete its scratch files on exit. It must write all results to tables."""

    @wraps(job)
    def wrapper(
        warehouse: Warehouse, *args: _Arguments.args, **kwargs: _Arguments.kwargs
    ) -> None:
        with scratch_scope(warehouse.spark):
            job(warehouse, *args, **kwargs)

    return wrapper
