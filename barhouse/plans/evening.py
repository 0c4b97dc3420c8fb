"""End-of-day job: load prices, refresh models, run quality checks and screen for breakouts."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.analytics.screens import (
    STANDARD_SCREEN,
    BreakoutScreen,
    select_top_breakouts,
)
from barhouse.operators.quality import quality_report
from barhouse.plans.loads import daily_load
from barhouse.plans.refresh import refresh_models
from barhouse.plans.signals import refresh_summaries
from barhouse.plans.warehouse import Warehouse
from barhouse.sources.inputs import Inputs
from barhouse.sources.scratch import stage

logger = logging.getLogger(__name__)


def check_mart(warehouse: Warehouse, today: date) -> DataFrame:
    """Run the quality checks on the stored mart, upsert the report for ``today`` and return it."""
    report = stage(quality_report(warehouse.mart.read(), today))
    warehouse.quality_reports.upsert(report.withColumn("checked_on", F.lit(today)))
    return report


def screen_mart(
    warehouse: Warehouse, screen: BreakoutScreen = STANDARD_SCREEN
) -> DataFrame:
    """Return the top breakouts for the mart's latest date, reading only its last partition."""
    return select_top_breakouts(
        warehouse.mart.read(since=warehouse.mart.latest()), screen
    )


def run_evening(
    warehouse: Warehouse, inputs: Inputs, run_id: int | None, today: date
) -> DataFrame:
    """Load the run if given, refresh the models, check the mart and return the screener results.

    Failed checks do not block the screener; they are counted in ``failed_checks``. If interrupted,
    rerun with the same ``run_id``: completed steps are idempotent. Monthly summaries are also
    refreshed if the warehouse maintains them.
    """
    if run_id is not None:
        daily_load(warehouse, inputs, run_id)
    refresh_models(warehouse)
    if not warehouse.summaries.is_new():
        refresh_summaries(warehouse)
    failed_checks = check_mart(warehouse, today).filter(F.col("failures") > 0).collect()
    for check in failed_checks:
        logger.warning(
            "Check %s has %d failures.", check["test_name"], check["failures"]
        )
    return screen_mart(warehouse).withColumn("failed_checks", F.lit(len(failed_checks)))
