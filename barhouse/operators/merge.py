"""Join-based change detection for merges. The target tables apply the resulting changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.literals import isin_literals

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
KEEP = "keep"


def new_rows(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return batch rows whose key is not in ``stored``, with ``action`` set to insert."""
    return batch.join(stored, list(key), "left_anti").withColumn(
        "action", F.lit(INSERT)
    )


def drop_fully_loaded_dates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Drop the dates for which all of the batch's tickers are already stored.

    Each ticker's dates are compared as 64-day bitmaps, so a batch that mostly overlaps the stored
    history is pruned for a fraction of the cost of shuffling it. Rows with a null date are kept.
    """
    offset = "pmod(unix_date(trade_date), 64)"

    def build_date_bitmaps(df: DataFrame, output_col: str) -> DataFrame:
        start = (F.unix_date("trade_date") - F.expr(offset)).alias("start")
        bitmap = F.expr(f"bit_or(shiftleft(1L, {offset}))").alias(output_col)
        return df.groupBy("ticker", start).agg(bitmap)

    dates_to_load = (
        build_date_bitmaps(batch, "offered")
        .join(build_date_bitmaps(stored, "held"), ["ticker", "start"], "left")
        .groupBy("start")
        .agg(F.expr("bit_or(offered & ~coalesce(held, 0))").alias("lacking"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.bit_get("lacking", "bit") == 1)
        .select(F.date_from_unix_date(F.col("start") + F.col("bit")))
    )
    has_new_bars = isin_literals(
        "trade_date", [day for (day,) in dates_to_load.collect()]
    )
    return batch.filter(has_new_bars | F.isnull("trade_date"))


def classify_upserts(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Classify each batch row as an insert or an update. Batch keys must be unique.

    Adds ``action``, ``old`` (the stored values as a struct) and ``changed``, which is false only
    if the key has exactly one stored row and it is identical. ``stored`` may have duplicate keys.
    """
    value_cols = [name for name in stored.columns if name not in key]
    existing = stored.groupBy(*key).agg(
        F.count("*").alias("_copies"),
        F.struct(*(F.first(name).alias(name) for name in value_cols)).alias("old"),
    )
    is_unchanged = F.col("_copies").eqNullSafe(1) & F.struct(*value_cols).eqNullSafe(
        F.col("old")
    )
    return batch.join(existing, list(key), "left").select(
        *batch.columns,
        F.when(F.isnull("_copies"), INSERT).otherwise(UPDATE).alias("action"),
        "old",
        (~is_unchanged).alias("changed"),
    )


def changed_rows(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the upserts that would change the table, using null-safe value comparison."""
    return classify_upserts(stored, batch, key).filter("changed").drop("changed")


def compute_changes(
    stored: DataFrame, desired: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute the inserts, updates and deletes needed to make ``stored`` match ``desired``."""
    deletes = stored.join(desired, list(key), "left_anti").withColumn(
        "action", F.lit(DELETE)
    )
    return changed_rows(stored, desired, key).drop("old").unionByName(deletes)


def _new_and_old_sort_keys(order: Sequence[str]) -> tuple[Column, Column]:
    return F.struct(*order), F.struct(
        *(F.col("old")[name].alias(name) for name in order)
    )


def is_later(*order: str) -> Column:
    """Check whether a batch row sorts after its matched stored row."""
    new, old = _new_and_old_sort_keys(order)
    return new > old


def is_earlier(*order: str) -> Column:
    """Check whether a batch row sorts before its matched stored row."""
    new, old = _new_and_old_sort_keys(order)
    return new < old


def with_actions(table: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the merge ``action`` applied to each table row, defaulting to ``keep``."""
    return table.join(changes.select(*key, "action"), list(key), "left").fillna(
        {"action": KEEP}
    )
