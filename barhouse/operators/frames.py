"""Unpivot wide vendor frames, which have one group of fields per ticker, to one row per bar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions import validity
from barhouse.schemas import BAR_FIELDS, BAR_KEY

# Maps each OHLCV column to the vendor's field name.
VENDOR_FIELDS = dict(zip(BAR_FIELDS, ("Open", "High", "Low", "Close", "Volume")))


def _parse_frames(frames: DataFrame) -> DataFrame:
    """Deduplicate frames, flag the ``readable`` ones and parse those into a ``members`` variant.

    Spark's JSON parser stops after the first value and ignores trailing text. To detect it, the
    payload is wrapped in an array with its own hash as a sentinel, which must survive parsing.
    """
    sentinel = F.xxhash64("payload").cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(","), sentinel, F.lit("]"))
    )
    is_fully_parsed = F.try_variant_get("sealed", "$[1]", "string").eqNullSafe(sentinel)
    is_object = F.col("payload").rlike(r"^\s*\{")
    members = F.when(F.col("readable"), F.try_variant_get("sealed", "$[0]", "variant"))
    return (
        frames.distinct()
        .withColumn("sealed", wrapped)
        .withColumn("readable", is_object & is_fully_parsed)
        .withColumn("members", members)
    )


def _extract_number(variant_col: str, field: str) -> Column:
    """Extract a JSON number as a double. Any other value, including a quoted number, gives null."""
    json_text = F.to_json(F.try_variant_get(variant_col, f"$.{field}", "variant"))
    return F.when(json_text.rlike(r"^-?\d"), json_text.try_cast("double"))


def unreadable_frames(frames: DataFrame) -> DataFrame:
    """Return frames whose payload is missing, truncated or not a single JSON object."""
    return _parse_frames(frames).filter(~F.col("readable")).select(*frames.columns)


def unpivot_bars(frames: DataFrame) -> DataFrame:
    """Explode each readable JSON frame into one row per ticker with at least one numeric value."""
    members = frames.sparkSession.tvf.variant_explode(F.col("members").outer())
    return (
        _parse_frames(frames)
        .select("frame_id", "trade_date", "fetched_at", "members")
        .lateralJoin(members)
        .withColumnRenamed("key", "ticker")
        .select(
            "frame_id",
            *BAR_KEY,
            *(
                _extract_number("value", source).alias(target)
                for target, source in VENDOR_FIELDS.items()
            ),
            "fetched_at",
        )
        .dropna(how="all", subset=list(BAR_FIELDS))
    )


def unpivot_ticker_columns(
    wide: DataFrame, id_cols: Sequence[str] = ("trade_date",)
) -> DataFrame:
    """Unpivot the per-ticker struct columns (all except ``id_cols``) into non-empty bars."""
    value_cols = (
        F.col("bar")[source].alias(target) for target, source in VENDOR_FIELDS.items()
    )
    bars = wide.unpivot(list(id_cols), None, "ticker", "bar").select(
        "ticker", *id_cols, *value_cols
    )
    return bars.filter(~validity.is_empty())
