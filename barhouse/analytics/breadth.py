"""Market breadth indicators, one row per trade date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.ranking import quantile_by_position, with_position
from barhouse.schemas import BAR_KEY


def market_breadth(mart: DataFrame) -> DataFrame:
    """Compute daily advances, declines, new highs, spikes, breakouts and exact median return."""
    indicators = mart.select(
        *BAR_KEY,
        "daily_return",
        "is_volume_spike",
        "is_breakout_candidate",
        (F.col("close") > F.col("high_20d")).alias("is_new_high"),
        F.isnotnull("daily_return").alias("has_return"),
    )
    daily_stats = (
        with_position(
            indicators, ["trade_date", "has_return"], ["daily_return", "ticker"]
        )
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("tickers"),
            F.count_if(F.col("daily_return") > 0).alias("advancers"),
            F.count_if(F.col("daily_return") < 0).alias("decliners"),
            F.count_if("is_new_high").alias("new_highs"),
            F.sum("is_volume_spike").alias("volume_spikes"),
            F.sum("is_breakout_candidate").alias("breakouts"),
            quantile_by_position("daily_return", 0.5).alias("median_return"),
        )
    )
    # The unpartitioned window is safe because the aggregate has only one row per date.
    net_advances = F.sum(F.col("advancers") - F.col("decliners"))
    return daily_stats.withColumn(
        "advance_decline_line", net_advances.over(Window.orderBy("trade_date"))
    )
