"""Cluster tickers by median absolute return, share of positive returns and trading volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.learning.holdout import feature_vector
from barhouse.operators.models import with_returns
from barhouse.sources.scratch import stage

FEATURE_COLUMNS = ("typical_move", "up_share", "log_volume")

# Maximum number of k-means runs. Restarts stop once the clusters explain half of the variance.
_MAX_STARTS = 5


def ticker_traits(bars: DataFrame, min_returns: int = 50) -> DataFrame:
    """Compute the three features for each ticker with enough returns and a positive mean volume."""
    return (
        with_returns(bars)
        .groupBy("ticker")
        .agg(
            F.median(F.abs("daily_return")).alias("typical_move"),
            F.avg((F.col("daily_return") > 0).cast("int")).alias("up_share"),
            F.ln(F.avg("volume")).alias("log_volume"),
            F.count("daily_return").alias("returns"),
        )
        .filter((F.col("returns") >= min_returns) & F.isnotnull("log_volume"))
        .drop("returns")
    )


def _fit_best_kmeans(
    vectors_df: DataFrame, num_clusters: int, total_sum_of_squares: float
) -> KMeansModel:
    models = {}
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=4, maxIter=50, tol=1e-2
        ).fit(vectors_df)
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        models[num_empty_clusters, model.summary.trainingCost] = model
        if (
            not num_empty_clusters
            and model.summary.trainingCost <= total_sum_of_squares / 2
        ):
            break
    return models[min(models)]


def ticker_style_clusters(bars: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each ticker's features and ``cluster``, using k-means on the standardised features.

    Clusters are numbered from 1, ordered by their alphabetically first ticker.
    """
    features_df = stage(ticker_traits(bars))
    stddev_exprs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        for name in FEATURE_COLUMNS
    )
    ticker_count, means, stddevs = features_df.agg(
        F.count("*"), F.array(*map(F.avg, FEATURE_COLUMNS)), F.array(*stddev_exprs)
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
        if stddev
    ]
    if not standardised:
        return features_df.withColumn("cluster", F.lit(1))

    vectors_df = features_df.withColumn("features", feature_vector(standardised))
    clustered_df = _fit_best_kmeans(
        vectors_df, num_clusters, ticker_count * len(standardised)
    ).transform(vectors_df)

    first_tickers = (
        clustered_df.groupBy("prediction").agg(F.min("ticker").alias("first")).collect()
    )
    cluster_order = [
        row["prediction"] for row in sorted(first_tickers, key=lambda row: row["first"])
    ]
    cluster_id = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return clustered_df.select(*features_df.columns, cluster_id.alias("cluster"))
