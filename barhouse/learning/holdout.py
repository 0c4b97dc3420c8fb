"""Shared forecasting helpers: feature vectors, time-based train/test split and metric reporting."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNUSED = "unused"


def split_label(target: Column, target_date: Column, test_from: date) -> Column:
    """Label rows from ``test_from`` onward as test, and rows with a target known earlier as train.

    Rows whose target horizon overlaps the test period are marked unused to prevent data leakage.
    """
    return (
        F.when(F.col("trade_date") >= test_from, TEST)
        .when(target.isNotNull() & (target_date < test_from), TRAIN)
        .otherwise(UNUSED)
    )


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble the features into an MLlib vector, filling nulls with 0."""
    return array_to_vector(
        F.array(*(F.coalesce(value, F.lit(0.0)) for value in features))
    )


def report_metric(
    spark: SparkSession,
    model_dir: str,
    metric_name: str,
    test_row_count: int,
    model: float | None,
    baseline: float | None,
) -> None:
    """Log the test metric and its baseline, and write both as JSON next to the model."""
    logger.info(
        "%s on %d test rows: %s, baseline %s",
        metric_name,
        test_row_count,
        model,
        baseline,
    )
    report = {
        "measure": metric_name,
        "test_rows": test_row_count,
        "model": model,
        "baseline": baseline,
    }
    report_df = spark.range(1, numPartitions=1).select(
        *(F.lit(v).alias(k) for k, v in report.items())
    )
    report_df.write.json(f"{model_dir}/evaluation", ignoreNullFields=False)
