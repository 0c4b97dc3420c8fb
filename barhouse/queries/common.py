"""Input readers and warehouse setup helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barhouse.operators.dedupe import current_bars, current_bars_by_ticker
from barhouse.plans.warehouse import Warehouse
from barhouse.sources.inputs import Inputs
from barhouse.sources.partitions import Grain
from barhouse.sources.scratch import new_scratch_path
from barhouse.sources.watchlist_csv import write_watchlist_csv


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input price table, deduplicated to the current bar for each ticker and date."""
    return current_bars(Inputs(spark, data_dir).prices)


def read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current bars partitioned by ticker, for queries over each ticker's full history."""
    return current_bars_by_ticker(Inputs(spark, data_dir).prices)


def scratch_warehouse(
    spark: SparkSession, strict_mart: bool = False, grain: Grain = "month"
) -> Warehouse:
    """Create an empty temporary warehouse that lasts for the lifetime of the application."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), strict_mart, grain)


def warehouse_with(prices: DataFrame, grain: Grain = "month") -> Warehouse:
    """Create a scratch warehouse with its price table seeded from ``prices``."""
    warehouse = scratch_warehouse(prices.sparkSession, grain=grain)
    warehouse.prices.replace(prices)
    return warehouse


def inputs_with_csv_watchlist(spark: SparkSession, data_dir: str) -> Inputs:
    """Return the inputs with the watchlist exported to CSV, the format that load jobs receive."""
    csv_dir = new_scratch_path(spark, "watchlist")
    write_watchlist_csv(Inputs(spark, data_dir).watchlist, csv_dir)
    return Inputs(spark, data_dir, watchlist_csv=csv_dir)
