"""ML models trained on the current bars. Models are saved to a scratch directory by default."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barhouse.learning import breakouts, styles, suspects, volatility
from barhouse.queries.common import read_histories
from barhouse.sources.scratch import new_scratch_path

TEST_START_DATE = date(2026, 4, 1)


def breakout_outcome_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_START_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each breakout candidate closes higher five days later."""
    model_dir = model_dir or new_scratch_path(spark, "model")
    return breakouts.breakout_outcome_model(
        read_histories(spark, data_dir), test_from, model_dir
    )


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_START_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast volatility over the next 20 days, alongside the trailing and realized values."""
    model_dir = model_dir or new_scratch_path(spark, "model")
    return volatility.volatility_forecast(
        read_histories(spark, data_dir), test_from, model_dir
    )


def ticker_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five styles by typical price move, upward bias and liquidity."""
    return styles.ticker_style_clusters(read_histories(spark, data_dir))


def suspect_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar by how likely it is to be a vendor error, and report the main reason."""
    return suspects.suspect_bar_scores(read_histories(spark, data_dir))
