"""Transform raw vendor bars into price table rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse import schemas
from barhouse.functions import validity
from barhouse.functions.clock import NEW_YORK, Exchange, utc_date, year_month
from barhouse.operators.dedupe import keep_first, keep_last
from barhouse.operators.skew import salted_join
from barhouse.operators.watchlists import distinct_symbols
from barhouse.schemas import BAR_FIELDS, BAR_KEY
from barhouse.sources.scratch import stage

DOWNLOAD_ORDER = ("fetched_at", "bar_id")

NO_DATA = "no_data"

_LOADS_PER_PAGE = 1_000

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def drop_empty_bars(bars: DataFrame) -> DataFrame:
    """Drop bars that have no values and replace NaN with null in the rest."""
    return bars.filter(~validity.is_empty()).withColumns(
        {field: F.when(~F.isnan(field), F.col(field)) for field in BAR_FIELDS}
    )


def normalize_bars(bars: DataFrame, run_ts: Column, *extra_cols: str) -> DataFrame:
    """Project storable bars to the price schema plus ``extra_cols``, casting volume to long."""
    normalized = bars.withColumns(
        {"volume": F.col("volume").cast("long"), "run_ts": run_ts}
    )
    return normalized.select(*schemas.STOCK_PRICES.names, *extra_cols)


def is_final(exchange: Exchange = NEW_YORK) -> Column:
    """Check whether a bar was fetched at or after session close, and so covers the full day."""
    return F.col("fetched_at") >= exchange.closing_instant("trade_date")


def scan_bars(
    bars: DataFrame, watchlist: DataFrame, start: date, end: date
) -> DataFrame:
    """Return non-empty bars for watchlist tickers in ``[start, end)``, one row per ``bar_id``."""
    in_range = bars.filter((F.col("trade_date") >= start) & (F.col("trade_date") < end))
    non_empty = drop_empty_bars(in_range).drop("run_id")
    watchlist_bars = salted_join(
        non_empty.distinct(),
        distinct_symbols(watchlist),
        ["ticker"],
        "left_semi",
        sample_from=non_empty,
    )
    return watchlist_bars.select(*non_empty.columns)


def latest_bar(bars: DataFrame) -> DataFrame:
    """Return the latest non-empty bar for each ticker, breaking ties by latest download."""
    non_empty = drop_empty_bars(bars.filter(validity.has_key()))
    return keep_last(
        non_empty.select(*BAR_KEY, *BAR_FIELDS, *DOWNLOAD_ORDER),
        ["ticker"],
        ["trade_date", *DOWNLOAD_ORDER],
    )


def latest_downloaded_prices(bars: DataFrame) -> DataFrame:
    """Return the latest storable download per ticker and date as a price row with ``bar_id``."""
    storable = normalize_bars(
        bars.filter(validity.is_storable()), F.col("fetched_at"), "bar_id"
    )
    return keep_last(storable, BAR_KEY, ["run_ts", "bar_id"])


def dedupe_batch(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the first storable bar per run, ticker and date, and add the run timestamp."""
    deduped = keep_first(
        bars.filter(validity.is_storable()), ["run_id", *BAR_KEY], ["bar_id"]
    )
    batches = salted_join(deduped, runs.select("run_id", "run_ts"), ["run_id"])
    normalized = normalize_bars(batches, F.col("run_ts"), "run_id")
    return normalized.select("run_id", *schemas.STOCK_PRICES.names)


def rejected_bars(bars: DataFrame) -> DataFrame:
    """Return distinct rejected bars with their raw values, rejection reason and invalid fields."""
    return (
        bars.select(*schemas.VENDOR_BARS.names)
        .filter(~validity.is_storable())
        .distinct()
        .withColumns(
            {"reason": validity.rejection_reason(), "bad_fields": validity.bad_fields()}
        )
    )


def skipped_tickers(
    bars: DataFrame, watchlist: DataFrame, loads: DataFrame
) -> DataFrame:
    """Find the watchlist symbols with no bars (``no_data``) or only ``empty`` bars in each load.

    ``loads`` has a single column, the load identifier, which must also exist in ``bars``. To avoid
    a cross join of loads and symbols, the loads with data for each symbol are subtracted from an
    array of all loads. That array is hashed into pages to bound its size.
    """
    (load_col,) = loads.columns
    loads = stage(loads.distinct())
    num_pages = loads.count() // _LOADS_PER_PAGE + 1
    page = F.pmod(F.hash(load_col), F.lit(num_pages)).alias("page")

    expected = loads.groupBy(page).agg(F.collect_list(load_col).alias("expected"))
    received = (
        bars.groupBy("ticker", load_col)
        .agg(F.bool_or(~validity.is_empty()).alias("has_values"))
        .groupBy("ticker", page)
        .agg(
            F.collect_list(F.when(F.col("has_values"), F.col(load_col))).alias(
                "served"
            ),
            F.collect_list(F.when(~F.col("has_values"), F.col(load_col))).alias(
                "empty"
            ),
        )
    )
    ticker_pages = (
        distinct_symbols(watchlist)
        .withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(num_pages - 1))))
        .join(received, ["ticker", "page"], "left")
    )
    missing_loads = F.coalesce(F.array_except("expected", "served"), "expected")
    reason = F.when(
        F.array_contains("empty", F.col(load_col)), validity.EMPTY
    ).otherwise(NO_DATA)
    return (
        salted_join(ticker_pages, expected, ["page"])
        .withColumn(load_col, F.explode(missing_loads))
        .select(load_col, "ticker", reason.alias("reason"))
    )


def approx_feed_coverage(bars: DataFrame) -> DataFrame:
    """Count storable rows and estimate distinct tickers and bars per UTC day, month and ``all``.

    The feed is scanned once into daily HyperLogLog sketches, which are merged for the rollups.
    """
    daily_sketches = (
        bars.filter(validity.is_storable())
        .groupBy(utc_date("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), _SKETCH_BITS).alias("ticker_days"),
        )
    )
    period = F.coalesce(F.col("day").cast("string"), "month", F.lit("all"))
    return (
        daily_sketches.withColumn("month", year_month("day"))
        .rollup("month", "day")
        .agg(
            F.sum("rows").alias("delivered_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("tickers"),
            F.hll_sketch_estimate(F.hll_union_agg("ticker_days")).alias("ticker_days"),
        )
        .filter(F.col("delivered_rows") > 0)
        .select(period.alias("period"), "delivered_rows", "tickers", "ticker_days")
    )
