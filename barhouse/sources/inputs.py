"""The raw inputs of the warehouse, read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barhouse import schemas
from barhouse.sources.watchlist_csv import read_watchlist_csv


@dataclass(frozen=True)
class Inputs:
    """Reads each input from a Parquet file or directory at ``<folder>/<table>.parquet``.

    If ``watchlist_csv`` is set, the watchlist is read from that CSV file or directory instead.
    """

    spark: SparkSession
    folder: str
    watchlist_csv: str | None = None

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def prices(self) -> DataFrame:
        """The raw price table: one row per bar and load, so it may contain duplicate keys."""
        return self._read("stock_prices", schemas.STOCK_PRICES)

    @property
    def vendor_bars(self) -> DataFrame:
        """Landed daily downloads: one row per bar that the vendor returned."""
        return self._read("vendor_bars", schemas.VENDOR_BARS)

    @property
    def vendor_frames(self) -> DataFrame:
        """Landed historical downloads: one JSON object per date, keyed by ticker."""
        return self._read("vendor_frames", schemas.VENDOR_FRAMES)

    @property
    def watchlist(self) -> DataFrame:
        """The raw, unnormalized entries of all watchlists."""
        if self.watchlist_csv is not None:
            return read_watchlist_csv(self.spark, self.watchlist_csv)
        return self._read("watchlist", schemas.WATCHLIST)

    @property
    def load_runs(self) -> DataFrame:
        """One row per loader run."""
        return self._read("load_runs", schemas.LOAD_RUNS)

    @property
    def holidays(self) -> DataFrame:
        """The dates on which the exchange is closed."""
        return self._read("market_holidays", schemas.MARKET_HOLIDAYS)

    @property
    def split_notices(self) -> DataFrame:
        """Announcements, amendments and withdrawals of stock splits."""
        return self._read("split_notices", schemas.SPLIT_NOTICES)

    @property
    def trade_ticks(self) -> DataFrame:
        """Individual trades as reported by the venue."""
        return self._read("trade_ticks", schemas.TRADE_TICKS)
