"""Volume spike detection, and volume ratio percentiles for choosing a spike threshold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions import series
from barhouse.functions.clock import year_month
from barhouse.operators.selection import exact_quantiles
from barhouse.schemas import BAR_KEY

PERCENTILES = {"median": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95}


def volume_spikes(bars: DataFrame, span: int = 20, factor: float = 2) -> DataFrame:
    """Return bars whose volume exceeds ``factor`` times its moving average.

    The average covers up to ``span`` bars, including the current one.
    """
    avg_col = f"avg_volume_{span}"
    return (
        bars.select(
            *BAR_KEY,
            "volume",
            F.avg("volume").over(series.trailing_window(span)).alias(avg_col),
        )
        .filter(F.col("volume") > factor * F.col(avg_col))
        .withColumn("volume_spike_flag", F.lit(1))
    )


def volume_ratios(bars: DataFrame, span: int = 20) -> DataFrame:
    """Divide volume by its moving average over a full ``span`` bars, dropping null ratios."""
    avg_col = f"avg_volume_{span}"
    return (
        bars.select(*BAR_KEY, "volume")
        .withColumn(avg_col, series.over_full_frame(F.avg("volume"), span))
        .withColumn("volume_spike_ratio", F.try_divide("volume", avg_col))
        .filter(F.isnotnull("volume_spike_ratio"))
    )


def volume_spikes_strict(
    bars: DataFrame, span: int = 20, min_ratio: float = 1.85
) -> DataFrame:
    """Return bars whose volume ratio exceeds ``min_ratio``."""
    return volume_ratios(bars, span).filter(F.col("volume_spike_ratio") > min_ratio)


def volume_spike_percentiles(
    bars: DataFrame, percentiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Return one row of exact volume ratio percentiles, computed without a global sort."""
    values = exact_quantiles(
        volume_ratios(bars), "volume_spike_ratio", list(percentiles.values())
    )
    columns = (
        F.lit(value).cast("double").alias(name)
        for name, value in zip(percentiles, values)
    )
    return bars.sparkSession.range(1, numPartitions=1).select(*columns)


def approx_spike_percentiles(
    bars: DataFrame,
    percentiles: Mapping[str, float] = PERCENTILES,
    accuracy: int = 4_000,
) -> DataFrame:
    """Compute approximate volume ratio percentiles per month and overall (period ``all``).

    Only small quantile sketches are shuffled, not the ratios. The relative rank error within
    each period is at most about ``1 / accuracy``.
    """
    estimates = F.percentile_approx(
        "volume_spike_ratio", list(percentiles.values()), accuracy
    )
    return (
        volume_ratios(bars)
        .withColumn("month", F.trunc("trade_date", "month"))
        .rollup("month")
        .agg(F.count("*").alias("ratios"), estimates.alias("estimates"))
        .filter(F.col("ratios") > 0)
        .select(
            F.coalesce(year_month("month"), F.lit("all")).alias("period"),
            "ratios",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(percentiles)
            ),
        )
    )


def rising_volume_days(bars: DataFrame) -> DataFrame:
    """Return bars that end three days of strictly increasing volume, with both lagged volumes."""
    return bars.withColumns(
        {f"prev_volume_{offset}": series.lag("volume", offset) for offset in (1, 2)}
    ).filter(
        (F.col("volume") > F.col("prev_volume_1"))
        & (F.col("prev_volume_1") > F.col("prev_volume_2"))
    )
