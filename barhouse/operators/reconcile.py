"""Reconcile input datasets to find errors that row-level checks cannot detect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions import validity
from barhouse.functions.clock import NEW_YORK, Exchange
from barhouse.operators import feed
from barhouse.operators.trades import valid_trades
from barhouse.operators.watchlists import symbol_counts, distinct_symbols
from barhouse.schemas import BAR_FIELDS, BAR_KEY, PRICE_FIELDS

# Possible load outcomes for a downloaded bar, and the subset that needs investigation.
OUTCOMES = ("rejected", "missing", "matching", "superseded", "differing")
EXCEPTION_OUTCOMES = ("missing", "differing")

# Unicode full-width forms are at a fixed code point offset from the visible ASCII characters.
_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(chr(ord(character) + 0xFEE0) for character in _ASCII)


def _normalize_symbol(symbol_col: str) -> Column:
    return F.upper(F.trim(F.translate(symbol_col, _FULL_WIDTH, _ASCII)))


def watchlist_audit(
    watchlist: DataFrame, prices: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Report watchlist symbols with stale or missing prices, and the reason.

    A ``stale`` symbol has no bar within ``max_age_days`` of the table's latest date. A ``mistyped``
    symbol has no bars, but its normalized ``suggestion`` (trimmed, uppercased and converted from
    full-width to ASCII) does. Any other symbol without bars is ``unknown``.
    """
    last_bar_dates = prices.groupBy("ticker").agg(F.max("trade_date").alias("last_bar"))
    latest_date = prices.agg(F.max("trade_date")).scalar()
    candidates = last_bar_dates.select(F.col("ticker").alias("candidate"))
    suggestion = F.when(F.isnull("last_bar"), F.col("candidate"))
    problem = (
        F.when(F.isnotnull("last_bar"), "stale")
        .when(suggestion.isNotNull(), "mistyped")
        .otherwise("unknown")
    )
    return (
        symbol_counts(watchlist)
        .join(last_bar_dates, "ticker", "left")
        .filter(
            F.isnull("last_bar") | (F.datediff(latest_date, "last_bar") > max_age_days)
        )
        .join(candidates, _normalize_symbol("ticker") == F.col("candidate"), "left")
        .withColumns({"problem": problem, "suggestion": suggestion})
        .select("ticker", "lists", "problem", "last_bar", "suggestion")
    )


def feed_disagreements(bars: DataFrame) -> DataFrame:
    """Find bars whose post-close downloads have conflicting closes or volumes.

    The stored values for these bars depend on which download survives deduplication.
    """
    final_bars = bars.filter(validity.is_storable() & feed.is_final())
    return (
        final_bars.groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("delivered_rows"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .filter("min_close < max_close OR min_volume < max_volume")
    )


def classify_load_outcomes(downloads: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare each run's downloads, which must have ``run_ts``, to ``bars`` and add ``outcome``.

    A download is ``rejected`` if incomplete, ``missing`` if not stored and ``matching`` if stored
    unchanged. Otherwise it is ``superseded`` if a later load replaced it, or else ``differing``.
    """
    stored = bars.select(*BAR_KEY, F.struct(*BAR_FIELDS, "run_ts").alias("stored"))
    expected_values = {name: F.col(name) for name in PRICE_FIELDS}
    expected_values["volume"] = F.col("volume").try_cast("long")
    conditions = (
        ~validity.is_complete(),
        F.isnull("stored"),
        validity.all_of(
            F.col("stored")[name] == value for name, value in expected_values.items()
        ),
        F.col("stored.run_ts") > F.col("run_ts"),
        F.lit(True),
    )
    outcome = F.coalesce(
        *(F.when(cond, name) for cond, name in zip(conditions, OUTCOMES))
    )
    joined = downloads.join(stored, list(BAR_KEY), "left")
    return joined.withColumn("outcome", outcome).drop("stored")


def outcomes_per_run(
    outcomes: DataFrame, runs: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Count each outcome and the ``skipped`` watchlist symbols per run."""
    counts = outcomes.groupBy("run_id").agg(
        F.count("*").alias("served"),
        *(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES),
    )
    num_symbols = distinct_symbols(watchlist).agg(F.count("*")).scalar()
    return runs.join(counts, "run_id", "left").select(
        "run_id",
        F.col("trade_date").alias("load_date"),
        (num_symbols - F.zeroifnull("served")).alias("skipped"),
        *(F.zeroifnull(name).alias(name) for name in OUTCOMES),
    )


def trade_range_audit(
    ticks: DataFrame,
    bars: DataFrame,
    tolerance: float = 0.001,
    exchange: Exchange = NEW_YORK,
) -> DataFrame:
    """Compare each ticker's daily traded range during trading hours with its stored bar's range.

    A bar covers all venues, so its high and low should bound any single venue's trades. The
    ``verdict`` is ``inside``, ``outside`` by more than ``tolerance``, or ``no_range`` if the bar
    or its high or low is missing.
    """
    traded_ranges = (
        valid_trades(ticks.filter(exchange.in_trading_hours("traded_at")))
        .groupBy("ticker", exchange.local_date("traded_at").alias("trade_date"))
        .agg(F.min("price").alias("traded_low"), F.max("price").alias("traded_high"))
    )
    first_date = ticks.agg(exchange.local_date(F.min("traded_at"))).scalar()
    bar_ranges = bars.filter(F.col("trade_date") >= first_date).select(
        *BAR_KEY, "low", "high"
    )
    below_low = F.col("traded_low") < F.col("low") * (1 - tolerance)
    above_high = F.col("traded_high") > F.col("high") * (1 + tolerance)
    verdict = (
        F.when(F.isnull("low") | F.isnull("high"), "no_range")
        .when(below_low | above_high, "outside")
        .otherwise("inside")
    )
    return traded_ranges.join(bar_ranges, list(BAR_KEY), "left").withColumn(
        "verdict", verdict
    )
