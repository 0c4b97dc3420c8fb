"""Data quality queries on the stored tables.

Mart checks read the mart stored under the ``warehouse`` root. If no root is given, they build a
mart from the inputs, write it to scratch storage and read it back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barhouse.operators import calendar, quality, reconcile, splits
from barhouse.plans import upkeep
from barhouse.plans.warehouse import Warehouse
from barhouse.queries import models
from barhouse.queries.common import read_bars, read_histories, scratch_warehouse
from barhouse.sources.inputs import Inputs

CHECK_DATE = date(2026, 7, 3)


def _read_stored_mart(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> DataFrame:
    if warehouse is None:
        return models.mart_stock_features(spark, data_dir)
    return Warehouse(spark, warehouse).mart.read()


def quality_report(
    spark: SparkSession,
    data_dir: str,
    today: date = CHECK_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Run five checks on the stored feature mart and return the pass/fail status of each."""
    return quality.quality_report(_read_stored_mart(spark, data_dir, warehouse), today)


def duplicate_check(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count duplicate keys in the stored mart."""
    return quality.duplicate_check(_read_stored_mart(spark, data_dir, warehouse))


def null_check(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count stored mart rows with a null ticker, date or close."""
    return quality.null_check(_read_stored_mart(spark, data_dir, warehouse))


def valid_values(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count stored mart rows with an out-of-range 20- or 50-day return."""
    return quality.valid_values(_read_stored_mart(spark, data_dir, warehouse))


def volume_check(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count stored mart rows with zero or negative volume."""
    return quality.volume_check(_read_stored_mart(spark, data_dir, warehouse))


def data_is_up_to_date(
    spark: SparkSession,
    data_dir: str,
    today: date = CHECK_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Report one failure if the stored mart's latest date is over three days before ``today``."""
    return quality.data_is_up_to_date(
        _read_stored_mart(spark, data_dir, warehouse), today
    )


def price_quality_report(
    spark: SparkSession, data_dir: str, today: date = date(2026, 7, 6)
) -> DataFrame:
    """Run seven checks on the raw price table and quarantine the failing rows."""
    inputs = Inputs(spark, data_dir)
    return upkeep.check_prices(
        scratch_warehouse(spark), inputs.prices, inputs.holidays, today
    )


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows and tickers per date to detect outages, duplicate loads and late loads."""
    inputs = Inputs(spark, data_dir)
    return calendar.session_coverage(inputs.prices, inputs.holidays)


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each ticker's history, for planning backfills."""
    inputs = Inputs(spark, data_dir)
    return calendar.find_session_gaps(inputs.prices, inputs.holidays)


def price_jump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extreme day-over-day price jumps and flag those explained by an announced split."""
    notices = Inputs(spark, data_dir).split_notices
    return splits.price_jump_audit(read_histories(spark, data_dir), notices)


def watchlist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale, unknown or mistyped watchlist symbols and suggest likely corrections."""
    inputs = Inputs(spark, data_dir)
    return reconcile.watchlist_audit(inputs.watchlist, inputs.prices)


def feed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose post-close downloads have conflicting close or volume values."""
    return reconcile.feed_disagreements(Inputs(spark, data_dir).vendor_bars)


def trade_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per ticker and day whether the venue's trades are within the stored bar's range."""
    ticks = Inputs(spark, data_dir).trade_ticks
    return reconcile.trade_range_audit(ticks, read_bars(spark, data_dir))
