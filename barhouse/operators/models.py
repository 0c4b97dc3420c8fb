"""Build the three models: the daily fact table, the metrics table and the feature mart.

Functions named ``with_...`` add columns and preserve the existing ones. All functions except
:func:`fact_stock_daily` expect one row per ticker and date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse import schemas
from barhouse.functions import series
from barhouse.operators.ranking import position_by_range_partitions, with_position
from barhouse.operators.unions import union_by_ticker
from barhouse.sources.scratch import stage

AVERAGE_SPANS = (10, 20, 50)
MOMENTUM_SPANS = (5, 20, 50)
BASELINE_SPAN = 20

# Minimum ratio of the close to the recent high that counts as a breakout.
BREAKOUT_THRESHOLD = 0.99

# Maximum lookback of any metric or feature, in non-null closes.
REQUIRED_HISTORY_BARS = max(*AVERAGE_SPANS, *MOMENTUM_SPANS, BASELINE_SPAN) + 1

_MAIN_FEATURES = (
    "return_20d",
    "return_50d",
    "vol_20d",
    "is_breakout_candidate",
    "momentum_rank",
)


def fact_stock_daily(prices: DataFrame) -> DataFrame:
    """Return price rows without the load timestamp. No rows are filtered or deduplicated."""
    return prices.select(*schemas.FACT.names)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``prev_close`` and the ``daily_return`` relative to it."""
    return bars.withColumn("prev_close", series.lag("close")).withColumn(
        "daily_return", series.relative_change(F.col("close"), F.col("prev_close"))
    )


def return_rows(bars: DataFrame) -> DataFrame:
    """Add returns and drop bars with no previous close, excluding them from downstream windows."""
    return with_returns(bars).filter(F.isnotnull("prev_close"))


def with_metrics(bars: DataFrame, spans: Sequence[int] = AVERAGE_SPANS) -> DataFrame:
    """Add the daily return and ``ma_<span>``, the moving average close over up to ``span`` bars."""
    return with_returns(bars).withColumns(
        {
            f"ma_{span}": F.avg("close").over(series.trailing_window(span))
            for span in spans
        }
    )


def stock_daily_metrics(
    bars: DataFrame, spans: Sequence[int] = AVERAGE_SPANS
) -> DataFrame:
    """Build the metrics table with each bar's close, daily return and moving averages."""
    return with_metrics(bars, spans).select(
        *schemas.BAR_KEY, "close", "daily_return", *(f"ma_{span}" for span in spans)
    )


def _with_momentum(returns: DataFrame) -> DataFrame:
    return returns.withColumns(
        {
            f"return_{span}d": series.growth(F.col("close"), series.lag("close", span))
            for span in MOMENTUM_SPANS
        }
    )


def _with_breakout_signals(momentum: DataFrame) -> DataFrame:
    baseline_window = series.preceding_window(BASELINE_SPAN)
    is_spike = F.col("volume") > F.col("avg_volume_20d")
    is_near_high = F.col("close") >= F.col("high_20d") * BREAKOUT_THRESHOLD
    return momentum.withColumns(
        {
            "vol_20d": F.stddev_samp("daily_return").over(baseline_window),
            "avg_volume_20d": F.avg("volume").over(baseline_window),
            "high_20d": F.max("close").over(baseline_window),
        }
    ).withColumns(
        {
            "pct_of_20d_high": F.try_divide("close", "high_20d"),
            "is_volume_spike": series.flag(is_spike),
            "is_breakout_candidate": series.flag(
                is_spike & is_near_high & (F.col("return_20d") > 0)
            ),
        }
    )


def with_features(bars: DataFrame) -> DataFrame:
    """Add the mart columns derived from each ticker's own history to the :func:`return_rows`."""
    return _with_breakout_signals(_with_momentum(return_rows(bars)))


def with_features_or_nulls(bars: DataFrame) -> DataFrame:
    """Add features to every bar, leaving them null for bars with no previous close."""
    no_prev_close = bars.withColumn("prev_close", series.lag("close")).filter(
        F.isnull("prev_close")
    )
    return union_by_ticker(with_features(bars), no_prev_close)


def in_mart(strict: bool = False) -> Column:
    """Check whether a feature row has enough history to be included in the mart.

    With ``strict``, the volatility and volume baselines must also be non-null.
    """
    has_history = F.isnotnull("return_50d")
    if strict:
        return has_history & F.isnotnull("vol_20d") & F.isnotnull("avg_volume_20d")
    return has_history


def momentum_order() -> list[Column]:
    """Return the momentum sort order: 20-day return descending, nulls last, then ticker."""
    return [F.desc_nulls_last("return_20d"), F.asc("ticker")]


def rank_and_filter_mart(
    features: DataFrame, strict: bool = False, buckets: int = 0
) -> DataFrame:
    """Rank feature rows by momentum within each date, then keep those eligible for the mart.

    Tickers with too little history are ranked before being dropped, so ranks may have gaps. For
    input bucketed by ticker, pass the number of ``buckets`` to shuffle only the ranking columns.
    """
    features = features.select(*schemas.FEATURES.names)
    if buckets:
        ranked = _rank_and_join_back(features, buckets)
    else:
        ranked = with_position(features, ["trade_date"], momentum_order())
    rank = F.col("position").cast("int").alias("momentum_rank")
    return ranked.filter(in_mart(strict)).select(*schemas.FEATURES.names, rank)


def _rank_and_join_back(features: DataFrame, buckets: int) -> DataFrame:
    """Rank a projection of keys and returns, then join the ranks back to the features.

    Rows with a null ticker would not match in the join, so they are carried along as structs.
    """
    key = list(schemas.BAR_KEY)
    with_ticker = features.filter(F.isnotnull("ticker"))
    null_ticker = features.filter(F.isnull("ticker"))
    rank_input = with_ticker.select(*key, "return_20d").unionByName(
        null_ticker.select(*key, "return_20d", F.struct("*").alias("_row")),
        allowMissingColumns=True,
    )
    ranks = position_by_range_partitions(
        rank_input, ["trade_date"], momentum_order(), drop=["return_20d"]
    )
    # Force a sort-merge join: ranks are so small on disk that Spark would broadcast millions.
    joined = with_ticker.join(ranks.select(*key, "position").hint("merge"), key)
    null_ticker_ranked = ranks.filter(F.isnull("ticker")).select("_row.*", "position")
    return union_by_ticker(joined, null_ticker_ranked.repartition(buckets, "ticker"))


def mart_stock_features(
    bars: DataFrame, strict: bool = False, buckets: int = 0
) -> DataFrame:
    """Build the mart of momentum, volatility, volume and breakout features with a daily rank."""
    return rank_and_filter_mart(with_features(bars), strict, buckets)


def unranked_mart(bars: DataFrame) -> DataFrame:
    """Build the mart without ``momentum_rank``, avoiding the shuffle by date."""
    return with_features(bars).filter(in_mart())


def latest_mart_day(bars: DataFrame) -> DataFrame:
    """Return the rows for the mart's latest date without building the full mart.

    That date cannot precede any ticker's last mart row, so each history is pruned to that row,
    its baseline lookback and any later rows before the expensive sliding windows are computed.
    """
    last_mart_date = F.max(F.when(in_mart(), F.col("trade_date"))).over(
        series.unbounded_window()
    )
    pruned_history = (
        _with_momentum(return_rows(bars))
        .withColumns(
            {
                "tail_start": F.coalesce(last_mart_date, "trade_date"),
                "needed_until": series.lead("trade_date", BASELINE_SPAN),
            }
        )
        .filter(
            F.isnull("needed_until") | (F.col("needed_until") >= F.col("tail_start"))
        )
    )
    recent_features = stage(
        _with_breakout_signals(pruned_history)
        .filter(F.col("trade_date") >= F.col("tail_start"))
        .select(*schemas.FEATURES.names)
    )
    latest_date = recent_features.filter(in_mart()).agg(F.max("trade_date")).scalar()
    return rank_and_filter_mart(
        recent_features.filter(F.col("trade_date") == latest_date)
    )


def model_overview(fact: DataFrame, metrics: DataFrame, mart: DataFrame) -> DataFrame:
    """Join each fact row to its metrics and main features, with nulls where there is no match."""
    key = list(schemas.BAR_KEY)
    return (
        fact.select(*key, "close", "volume")
        .join(metrics.drop("close"), key, "left")
        .join(mart.select(*key, *_MAIN_FEATURES), key, "left")
    )


def model_coverage(fact: DataFrame, metrics: DataFrame, mart: DataFrame) -> DataFrame:
    """Build the overview for possibly stale models, flagging which ones contain each fact row."""
    key, present = list(schemas.BAR_KEY), F.lit(True)
    metric_cols = ["daily_return", *(f"ma_{span}" for span in AVERAGE_SPANS)]
    return (
        fact.select(*key, "close", "volume")
        .join(
            metrics.select(*key, present.alias("in_metrics"), *metric_cols), key, "left"
        )
        .join(
            mart.select(*key, present.alias("in_mart"), "prev_close", *_MAIN_FEATURES),
            key,
            "left",
        )
        .fillna(False)
    )


def change_report(changes: DataFrame, metrics: DataFrame, mart: DataFrame) -> DataFrame:
    """Report inserted and updated fact rows with their old values and current metrics and rank."""
    key = list(schemas.BAR_KEY)
    old_values = (
        F.col("old")[name].alias(f"old_{name}") for name in ("close", "volume")
    )
    return (
        changes.select(*key, "action", *old_values, "close", "volume")
        .join(metrics.select(*key, "daily_return", "ma_50"), key, "left")
        .join(mart.select(*key, "momentum_rank"), key, "left")
    )


def snapshot_ranks(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Return every fact key with its current mart rank, if any, as ``old_momentum_rank``."""
    key = list(schemas.BAR_KEY)
    ranks = mart.select(*key, F.col("momentum_rank").alias("old_momentum_rank"))
    return fact.select(*key).join(ranks, key, "left")


def retraction_report(
    before: DataFrame,
    prices: DataFrame,
    fact: DataFrame,
    metrics: DataFrame,
    mart: DataFrame,
) -> DataFrame:
    """Report each table's current values for the keys that existed before a retraction.

    ``before`` is the :func:`snapshot_ranks` output captured prior to the retraction.
    """
    key = list(schemas.BAR_KEY)
    feature_cols = ("return_50d", "avg_volume_20d")
    # Counts left partitioned by the full key would force a shuffle of the other, bucketed tables.
    price_counts = prices.groupBy(*key).count().repartition("ticker")
    return (
        before.join(price_counts, key, "left")
        .join(fact.select(*key, "close"), key, "left")
        .join(metrics.select(*key, "daily_return", "ma_50"), key, "left")
        .join(mart.select(*key, *feature_cols, "momentum_rank"), key, "left")
        .select(
            *key,
            F.zeroifnull("count").alias("price_rows"),
            *(
                "close",
                "daily_return",
                "ma_50",
                *feature_cols,
                "old_momentum_rank",
                "momentum_rank",
            ),
        )
    )


def daily_totals(rows: DataFrame, value: str) -> DataFrame:
    """Compute control totals (counts and absolute sums) per date for validating a table."""

    def sum_abs(name: str) -> Column:
        return F.coalesce(F.sum(F.abs(F.col(name).cast("double"))), F.lit(0.0))

    return rows.groupBy("trade_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ticker").alias("tickers"),
        sum_abs("close").alias("close_total"),
        sum_abs(value).alias("value_total"),
    )
