"""Forecast each ticker's volatility over its next twenty bars.

Like the HAR model (Corsi, 2009), this linearly combines short- and long-window past volatility.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions import series
from barhouse.learning import holdout
from barhouse.operators.models import unranked_mart, with_returns
from barhouse.schemas import BAR_KEY
from barhouse.sources.scratch import stage

HORIZON = 20

# Clip features at this multiple of the typical move so a past stock split cannot skew forecasts.
_OUTLIER_MULTIPLE = 8

_REWEIGHTINGS = 6
_MIN_RESIDUAL = 1e-3


def _clip_outliers(size: Column) -> Column:
    limit = _OUTLIER_MULTIPLE * F.col("typical_move")
    return F.when(size > limit, limit).otherwise(size)


def examples(bars: DataFrame, test_from: date) -> DataFrame:
    """Return ``features``, ``actual`` and ``split`` for each mart row with non-null ``vol_20d``."""
    forward_window = series.following_window(HORIZON)
    actual = F.when(
        F.count("daily_return").over(forward_window) == HORIZON,
        F.stddev_samp("daily_return").over(forward_window),
    )
    abs_return = _clip_outliers(F.abs("daily_return"))
    day_range = _clip_outliers(
        F.abs(F.try_divide(F.col("high") - F.col("low"), F.col("close")))
    )
    window_features = {
        "move_5": F.avg(abs_return).over(series.trailing_window(5)),
        "move_20": F.avg(abs_return).over(series.trailing_window(20)),
        "move_ever": F.avg(F.nullif(abs_return, F.lit(0.0))).over(
            series.expanding_window()
        ),
        "range_20": F.avg(day_range).over(series.trailing_window(20)),
    }
    features_df = (
        with_returns(bars)
        .withColumn(
            "typical_move",
            series.robust_scale("daily_return", series.expanding_window()),
        )
        .withColumns(
            {
                **window_features,
                "actual": actual,
                "known_on": series.lead("trade_date", HORIZON),
            }
        )
    )
    features = [*map(F.col, window_features), _clip_outliers(F.col("vol_20d"))]
    return (
        unranked_mart(features_df)
        .filter(F.isnotnull("vol_20d"))
        .select(
            *BAR_KEY,
            holdout.split_label(F.col("actual"), F.col("known_on"), test_from).alias(
                "split"
            ),
            "vol_20d",
            "actual",
            holdout.feature_vector(features).alias("features"),
        )
    )


def train(train_df: DataFrame, model_dir: str) -> None:
    """Fit and save a least absolute deviations regression model.

    Uses iteratively reweighted least squares: each row is weighted by the inverse of its previous
    residual, starting from a zero forecast. Ordinary least squares would overfit extreme targets.
    """
    estimator = LinearRegression(
        labelCol="actual", weightCol="weight", solver="normal", regParam=1e-9
    )
    residual = F.greatest(
        F.abs(F.col("actual") - F.col("prediction")), F.lit(_MIN_RESIDUAL)
    )
    predictions_df = train_df.withColumn("prediction", F.lit(0.0))
    for _ in range(_REWEIGHTINGS):
        model = estimator.fit(
            predictions_df.select("features", "actual", (1 / residual).alias("weight"))
        )
        predictions_df = model.transform(train_df)
    model.save(f"{model_dir}/model")


def score(rows: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``forecast``, floored at zero."""
    scored_df = LinearRegressionModel.load(f"{model_dir}/model").transform(rows)
    return scored_df.select(
        *rows.columns, F.greatest("prediction", F.lit(0.0)).alias("forecast")
    )


def _evaluate(scored_df: DataFrame, model_dir: str) -> None:
    mae_exprs = (
        F.avg(F.abs(F.col(name) - F.col("actual"))) for name in ("forecast", "vol_20d")
    )
    metrics = (
        scored_df.filter(F.col("split") == holdout.TEST)
        .agg(F.count("actual"), *mae_exprs)
        .first()
    )
    holdout.report_metric(
        scored_df.sparkSession, model_dir, "mean_absolute_error", *metrics
    )


def volatility_forecast(bars: DataFrame, test_from: date, model_dir: str) -> DataFrame:
    """Train on labels available before ``test_from`` and forecast every row.

    Writes the model and its test error, with a trailing-volatility baseline, to the new directory
    ``model_dir``. If the training set is empty, the forecast falls back to trailing volatility.
    """
    examples_df = stage(examples(bars, test_from))
    train_df = examples_df.filter(F.col("split") == holdout.TRAIN)
    if train_df.isEmpty():
        scored_df = examples_df.withColumn("forecast", F.col("vol_20d"))
    else:
        train(train_df, model_dir)
        scored_df = score(examples_df, model_dir)
    _evaluate(scored_df, model_dir)
    return scored_df.drop("features")
