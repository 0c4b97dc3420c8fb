"""Stock splits: adjusting historical prices and distinguishing splits from real price jumps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions import series
from barhouse.operators.dedupe import keep_last
from barhouse.schemas import BAR_KEY, PRICE_FIELDS

# Ratios of close to previous close within this range are not flagged as price jumps.
ORDINARY_RATIOS = (0.7, 1.5)


def effective_splits(notices: DataFrame) -> DataFrame:
    """Return ``ticker, ex_date, ratio`` from each split's latest notice, omitting cancellations."""
    latest = keep_last(notices, ["ticker", "ex_date"], ["announced_at", "notice_id"])
    return latest.filter(F.col("ratio") > 0).select("ticker", "ex_date", "ratio")


def split_adjusted_prices(
    bars: DataFrame, notices: DataFrame, as_of_date: date
) -> DataFrame:
    """Adjust each bar for all subsequent splits up to and including ``as_of_date``.

    Prices are divided by the cumulative split factor and volume is multiplied by it. Splits are
    converted to disjoint date ranges with one factor each, so the join does not duplicate bars.
    """
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("ex_date"))
    factor_ranges = (
        effective_splits(notices)
        .filter(F.col("ex_date") <= as_of_date)
        .select(
            F.col("ticker").alias("split_ticker"),
            F.lead("ex_date").over(newest_first).alias("era_start"),
            F.col("ex_date").alias("era_end"),
            F.product("ratio").over(newest_first).alias("split_factor"),
        )
    )
    join_condition = (
        (F.col("ticker") == F.col("split_ticker"))
        & (F.col("trade_date") >= F.coalesce("era_start", "trade_date"))
        & (F.col("trade_date") < F.col("era_end"))
    )
    factor = F.coalesce("split_factor", F.lit(1.0))
    return bars.join(factor_ranges, join_condition, "left").select(
        *BAR_KEY,
        *(F.try_divide(field, factor).alias(field) for field in PRICE_FIELDS),
        (F.col("volume") * factor).alias("volume"),
        factor.alias("split_factor"),
    )


def price_jump_audit(bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Find extreme moves between positive closes, flagging those due to splits as ``explained``."""
    jumps = (
        bars.filter(F.col("close") > 0)
        .select(
            *BAR_KEY,
            series.lag("trade_date").alias("prev_date"),
            series.lag("close").alias("prev_close"),
            "close",
        )
        .withColumn("price_ratio", F.col("close") / F.col("prev_close"))
        .filter(~F.col("price_ratio").between(*ORDINARY_RATIOS))
    )
    splits = effective_splits(notices).withColumnRenamed("ticker", "split_ticker")
    join_condition = (
        (F.col("ticker") == F.col("split_ticker"))
        & (F.col("ex_date") > F.col("prev_date"))
        & (F.col("ex_date") <= F.col("trade_date"))
    )
    is_explained = (F.col("price_ratio") * F.col("split_ratio")).between(
        *ORDINARY_RATIOS
    )
    return (
        jumps.join(splits, join_condition, "left")
        .groupBy(*jumps.columns)
        .agg(F.product("ratio").alias("split_ratio"))
        .withColumn("explained", F.coalesce(is_explained, F.lit(False)))
        .drop("prev_date")
    )
