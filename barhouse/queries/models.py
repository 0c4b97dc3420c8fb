"""Dry runs of the full builds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barhouse.plans import builds
from barhouse.queries.common import read_histories, scratch_warehouse
from barhouse.sources.inputs import Inputs


def fact_stock_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price table rows, including duplicates, without the load timestamp."""
    warehouse = scratch_warehouse(spark)
    builds.build_fact(warehouse, Inputs(spark, data_dir).prices)
    return warehouse.fact.read()


def stock_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's daily return and its 10-, 20- and 50-day moving averages."""
    warehouse = scratch_warehouse(spark)
    builds.build_metrics(warehouse, read_histories(spark, data_dir))
    return warehouse.metrics.read()


def mart_stock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bar momentum, volatility, volume and breakout features and daily momentum rank."""
    warehouse = scratch_warehouse(spark)
    builds.build_mart(warehouse, read_histories(spark, data_dir))
    return warehouse.mart.read()


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar with its validity interval (SCD Type 2)."""
    warehouse = scratch_warehouse(spark)
    builds.build_revisions(warehouse, Inputs(spark, data_dir).prices)
    return warehouse.revisions.read()


def split_adjusted_prices(
    spark: SparkSession, data_dir: str, today: date = date(2026, 6, 30)
) -> DataFrame:
    """Return all history split-adjusted as of ``today``, so splits do not appear as price drops."""
    inputs = Inputs(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    builds.build_adjusted_prices(warehouse, inputs.prices, inputs.split_notices, today)
    return warehouse.adjusted_prices.read()
