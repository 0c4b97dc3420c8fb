"""Predict the probability that a breakout candidate closes higher five bars later."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions import series
from barhouse.learning import holdout
from barhouse.operators.models import unranked_mart
from barhouse.schemas import BAR_KEY
from barhouse.sources.scratch import stage

HORIZON = 5


def examples(bars: DataFrame, test_from: date) -> DataFrame:
    """Return each breakout candidate with its ``features``, ``outcome`` label and ``split``."""
    outcome = (series.lead("close", HORIZON) > F.col("close")).cast("int")
    split = holdout.split_label(outcome, series.lead("trade_date", HORIZON), test_from)
    # Scale each feature by a value that is large for that feature, then bound it with tanh so
    # that outliers from stock splits or bad prints cannot dominate the fit.
    features = [
        F.col("daily_return") / 0.05,
        F.col("return_5d") / 0.1,
        F.col("return_20d") / 0.2,
        F.col("return_50d") / 0.3,
        F.col("vol_20d") / 0.05,
        (F.col("pct_of_20d_high") - 1) / 0.05,
        F.try_divide("volume", "avg_volume_20d") - 1,
        F.try_divide("return_5d", "vol_20d") / 10,
        F.try_divide("return_20d", "vol_20d") / 20,
    ]
    return (
        unranked_mart(bars.withColumns({"outcome": outcome, "split": split}))
        .filter(F.col("is_breakout_candidate") == 1)
        .select(
            *BAR_KEY,
            "split",
            "outcome",
            "return_20d",
            holdout.feature_vector(map(F.tanh, features)).alias("features"),
        )
    )


def train(train_df: DataFrame, model_dir: str) -> None:
    """Fit and save a logistic regression model."""
    estimator = LogisticRegression(
        labelCol="outcome", family="binomial", regParam=0.01, tol=1e-5
    )
    estimator.fit(train_df).save(f"{model_dir}/model")


def score(rows: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``probability`` of a higher close."""
    scored_df = LogisticRegressionModel.load(f"{model_dir}/model").transform(rows)
    return scored_df.select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )


def _evaluate(scored_df: DataFrame, model_dir: str) -> None:
    test_df = scored_df.filter(
        (F.col("split") == holdout.TEST) & F.isnotnull("outcome")
    )
    row_count, positive_count = test_df.agg(
        F.count("*"), F.count_if(F.col("outcome") == 1)
    ).first()

    def compute_auc(score_col: str) -> float | None:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, labelCol="outcome"
        )
        return evaluator.evaluate(test_df) if 0 < positive_count < row_count else None

    auc_scores = compute_auc("probability"), compute_auc("return_20d")
    holdout.report_metric(
        scored_df.sparkSession, model_dir, "area_under_roc", row_count, *auc_scores
    )


def breakout_outcome_model(
    bars: DataFrame, test_from: date, model_dir: str
) -> DataFrame:
    """Train on labels available before ``test_from`` and score every candidate.

    Writes the model and its test metric, with a momentum-only baseline, to the new directory
    ``model_dir``. If the training set is empty, every probability is 0.5.
    """
    examples_df = stage(examples(bars, test_from))
    train_df = examples_df.filter(F.col("split") == holdout.TRAIN)
    if train_df.isEmpty():
        scored_df = examples_df.withColumn("probability", F.lit(0.5))
    else:
        train(train_df, model_dir)
        scored_df = score(examples_df, model_dir)
    _evaluate(scored_df, model_dir)
    return scored_df.select(*BAR_KEY, "split", "outcome", "probability")
