"""Delete bars that were loaded in error and propagate the deletes to downstream models."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from barhouse.plans.refresh import refresh_metrics_and_mart
from barhouse.plans.warehouse import Warehouse, frees_scratch

_SATURDAY = 5


@frees_scratch
def retract_dates(warehouse: Warehouse, days: Collection[date]) -> None:
    """Delete all rows for ``days`` from prices and fact, then refresh the metrics and the mart.

    Prices are deleted first so that a refresh cannot reinsert the bars. Rerun if interrupted.
    """
    warehouse.prices.delete_dates(days)
    warehouse.fact.delete_dates(days)
    refresh_metrics_and_mart(warehouse)


def retract_closed_days(warehouse: Warehouse, holidays: DataFrame) -> None:
    """Retract bars dated on weekends and holidays. Partitions without such dates are not read."""
    holiday_dates = {
        day for (day,) in holidays.select("holiday_date").distinct().collect()
    }
    stored_dates = warehouse.prices.partitions.days() | warehouse.fact.partitions.days()
    retract_dates(
        warehouse,
        [
            day
            for day in stored_dates
            if day.weekday() >= _SATURDAY or day in holiday_dates
        ],
    )
