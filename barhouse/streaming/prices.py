"""Stream daily bars from vendor files into the price table, and prices into the feature mart."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barhouse import schemas
from barhouse.operators import feed, merge
from barhouse.operators.dedupe import current_bars
from barhouse.operators.watchlists import only_watched
from barhouse.plans.refresh import refresh_mart
from barhouse.streaming.arrivals import Arrivals
from barhouse.streaming.tables import LiveWarehouse


def ingest_vendor_bars(
    warehouse: LiveWarehouse, watchlist_df: DataFrame, bars_df: DataFrame
) -> None:
    """Quarantine invalid bars and upsert final watchlist bars, unless a later download exists."""
    warehouse.rejected_bars.insert_missing(feed.rejected_bars(bars_df))
    prices = only_watched(
        feed.latest_downloaded_prices(bars_df.filter(feed.is_final())), watchlist_df
    )
    warehouse.prices.upsert(prices, update_if=merge.is_later("run_ts", "bar_id"))


def stream_load(
    warehouse: LiveWarehouse, source: Arrivals, read_watchlist: Callable[[], DataFrame]
) -> StreamingQuery:
    """Start a stream that maintains the price table, reloading the watchlist for each batch."""
    return source.start(
        warehouse.spark,
        schemas.VENDOR_BARS,
        lambda bars_df: ingest_vendor_bars(warehouse, read_watchlist(), bars_df),
    )


def take_prices(warehouse: LiveWarehouse, prices: DataFrame) -> None:
    """Upsert new, late and corrected prices into the fact table, then refresh the mart."""
    bars_df = current_bars(prices, warehouse.settle_buckets(prices))
    warehouse.fact.upsert(bars_df, update_if=merge.is_later("run_ts"))
    refresh_mart(warehouse)


def stream_features(warehouse: LiveWarehouse, source: Arrivals) -> StreamingQuery:
    """Start a stream that keeps the mart equivalent to a full rebuild from all ingested prices."""
    return source.start(
        warehouse.spark, schemas.STOCK_PRICES, partial(take_prices, warehouse)
    )
