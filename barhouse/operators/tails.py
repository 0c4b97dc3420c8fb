"""Per-ticker state persisted between incremental refreshes to avoid rereading old bars.

Each ticker has one state row, its tail. ``bars`` caches its most recent bars, with enough closes
for every rolling window, even for newly listed or thinly traded tickers. ``earlier_closes`` counts
the closes before those bars, and ``milestones`` holds a checkpoint date for every 51st close in the
full history. If the cached bars do not cover a change, the refresh resumes from a checkpoint.

A tail is valid up to the ticker's earliest change since it was written, and only that part is used.
It may therefore be newer than the model being refreshed, but must never be older.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barhouse.functions import series
from barhouse.operators.models import REQUIRED_HISTORY_BARS
from barhouse.operators.unions import union_by_ticker
from barhouse.schemas import BAR_KEY, LOOKBACK_BAR

# Ten extra closes also cover late-arriving and corrected bars from the last two weeks.
TAIL_CLOSES = REQUIRED_HISTORY_BARS + 10


def tails_of(bars: DataFrame) -> DataFrame:
    """Compute each ticker's tail from its full history."""
    return _extract_tails(
        bars.withColumn(
            "closes_before", _count_preceding_closes(series.ticker_window())
        )
    )


def get_resume_points(changes: DataFrame, tails: DataFrame) -> DataFrame:
    """Return each changed ticker's reusable ``bars`` and the date to read from (``since``).

    Together they start at least 51 closes before the earliest date in ``changed_on``, or at the
    ticker's first close. ``earlier_closes`` and ``milestones`` describe the preceding history.
    """
    first_change = F.col("first_change")
    earlier_closes = F.zeroifnull("earlier_closes")
    unchanged_bars = F.filter("bars", lambda bar: bar["trade_date"] < first_change)
    has_enough_closes = (
        F.size(F.array_compact(F.col("bars.close"))) >= REQUIRED_HISTORY_BARS
    )
    num_prior_checkpoints = F.size(
        F.filter("milestones", lambda day: day < first_change)
    )
    # Null when the cached bars provide enough history.
    checkpoint_index = F.when(
        (earlier_closes > 0) & ~has_enough_closes,
        F.greatest(num_prior_checkpoints - 2, F.lit(0)),
    )
    skipped_closes = F.coalesce(
        F.col("milestone") * REQUIRED_HISTORY_BARS, earlier_closes
    )
    earlier_checkpoints = F.slice(
        "milestones", 1, F.ceil(skipped_closes / REQUIRED_HISTORY_BARS).cast("int")
    )
    return (
        changes.groupBy("ticker")
        .agg(F.collect_set("trade_date").alias("changed_on"))
        .join(tails, "ticker", "left")
        .withColumn("first_change", F.array_min("changed_on"))
        .withColumn("bars", unchanged_bars)
        .withColumn("milestone", checkpoint_index)
        .select(
            "ticker",
            "changed_on",
            F.least(F.get("milestones", "milestone"), first_change).alias("since"),
            F.when(F.isnull("milestone"), F.col("bars")).alias("bars"),
            skipped_closes.alias("earlier_closes"),
            F.coalesce(earlier_checkpoints, F.array()).alias("milestones"),
        )
    )


def resume_histories(resume_points: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return each ticker's bars from its resume point onwards.

    ``stored_bars`` must include all bars on or after ``since``. ``is_reached`` flags the bars that
    a change may affect. The affected range is measured in closes, so it is correct for thinly
    traded tickers and across null closes. A changed key without a bar is a delete, and is included
    with ``is_bar`` set to false.
    """
    ticker_cols = ("ticker", "earlier_closes")
    scanned_bars = stored_bars.join(resume_points, "ticker").filter(
        F.col("trade_date") >= F.col("since")
    )
    changes = resume_points.select(
        *ticker_cols, F.explode("changed_on").alias("trade_date")
    )
    combined = union_by_ticker(
        resume_points.select(*ticker_cols, F.inline("bars")).withColumn(
            "is_bar", F.lit(True)
        ),
        scanned_bars.select(*ticker_cols, *LOOKBACK_BAR.names).withColumn(
            "is_bar", F.lit(True)
        ),
        changes.withColumn("is_bar", F.lit(False)),
    )

    # Each change marker sorts immediately before the bar with the same date.
    window = Window.partitionBy("ticker").orderBy("trade_date", "is_bar")
    closes_at_last_change = F.max(
        F.when(~F.col("is_bar"), F.col("closes_before"))
    ).over(window)
    return (
        combined.withColumn(
            "closes_before", F.col("earlier_closes") + _count_preceding_closes(window)
        )
        .withColumns(
            {
                "is_reached": F.col("closes_before") - closes_at_last_change
                <= REQUIRED_HISTORY_BARS,
                "has_bar": F.lead("trade_date")
                .over(window)
                .eqNullSafe(F.col("trade_date")),
            }
        )
        .filter("is_bar OR NOT has_bar")
        .select(*BAR_KEY, "close", "volume", "closes_before", "is_bar", "is_reached")
    )


def advance_tails(
    tails: DataFrame, resume_points: DataFrame, histories: DataFrame
) -> DataFrame:
    """Update the tails of resumed tickers from ``histories``, leaving other tickers unchanged."""
    earlier_checkpoints = resume_points.select(
        "ticker", F.col("milestones").alias("earlier_milestones")
    )
    updated = (
        _extract_tails(histories.filter("is_bar"))
        .join(earlier_checkpoints, "ticker")
        .withColumn("milestones", F.concat("earlier_milestones", "milestones"))
    )
    return tails.join(earlier_checkpoints, "ticker", "left_anti").unionByName(
        updated.select(*tails.columns)
    )


def _count_preceding_closes(window: WindowSpec) -> Column:
    return F.count("close").over(window.rowsBetween(Window.unboundedPreceding, -1))


def _extract_tails(bars_with_counts: DataFrame) -> DataFrame:
    closes_before = F.col("closes_before")
    has_close = F.isnotnull("close")
    total_closes = F.max(closes_before + has_close.cast("int")).over(
        series.unbounded_window()
    )
    is_in_tail = F.col("is_carried")
    is_checkpoint = has_close & (closes_before % REQUIRED_HISTORY_BARS == 0)

    def collect_sorted(condition: Column, value: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, value)))

    return (
        bars_with_counts.withColumn(
            "is_carried", closes_before >= total_closes - TAIL_CLOSES
        )
        .groupBy("ticker")
        .agg(
            F.min(F.when(is_in_tail, closes_before)).alias("earlier_closes"),
            collect_sorted(is_checkpoint, F.col("trade_date")).alias("milestones"),
            collect_sorted(is_in_tail, F.struct(*LOOKBACK_BAR.names)).alias("bars"),
        )
    )
