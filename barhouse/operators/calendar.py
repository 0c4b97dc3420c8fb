"""Trading calendar operations, with coverage and gap checks for stored prices.

A session is a weekday that is not in the holiday table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions import series
from barhouse.functions.clock import NEW_YORK, Exchange, is_weekday
from barhouse.operators.dedupe import current_bars_by_ticker
from barhouse.schemas import BAR_KEY


def with_session_flag(
    df: DataFrame, holidays: DataFrame, date_col: str = "trade_date"
) -> DataFrame:
    """Add an ``is_session`` flag indicating whether ``date_col`` is a trading session."""
    # Safe to broadcast: there is only one row per distinct date.
    holiday_dates = F.broadcast(holidays.select("holiday_date").distinct())
    return (
        df.join(holiday_dates, F.col(date_col) == F.col("holiday_date"), "left")
        .withColumn("is_session", is_weekday(date_col) & F.isnull("holiday_date"))
        .drop("holiday_date")
    )


def trading_sessions(
    df: DataFrame, start_date: Column, end_date: Column, holidays: DataFrame
) -> DataFrame:
    """Explode each row by ``session_date``, from ``start_date`` to ``end_date`` inclusive."""
    offsets = F.sequence(F.lit(0), F.datediff(end_date, start_date))
    days = (
        df.filter(start_date <= end_date)
        .withColumn("_offset", F.explode(offsets))
        .withColumn("session_date", F.date_add(start_date, "_offset"))
    )
    flagged = with_session_flag(days, holidays, "session_date")
    return flagged.filter("is_session").drop("_offset", "is_session")


def sessions_in_price_range(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return each ``session_date`` from the earliest to the latest trade date in ``prices``."""
    date_range = prices.agg(
        F.min("trade_date").alias("first"), F.max("trade_date").alias("last")
    )
    return trading_sessions(date_range, F.col("first"), F.col("last"), holidays).select(
        "session_date"
    )


def last_completed_session(
    runs: DataFrame,
    holidays: DataFrame,
    exchange: Exchange = NEW_YORK,
    lookback_days: int = 7,
) -> DataFrame:
    """Add each run's ``local_date`` and ``target_date``, the last session closed as of ``run_ts``.

    ``target_date`` is null if the lookback window contains no completed session.
    """

    def has_closed(day: Column) -> Column:
        return is_weekday(day) & (exchange.closing_instant(day) <= F.col("run_ts"))

    days_back = F.sequence(F.lit(0), F.lit(lookback_days))
    weekdays = F.filter(
        F.transform(days_back, lambda n: F.date_sub("local_date", n)), has_closed
    )
    # The array stays small: there is only one value per distinct date.
    holiday_dates = holidays.agg(F.collect_set("holiday_date")).scalar()
    dated_runs = runs.withColumn("local_date", exchange.local_date("run_ts"))
    return dated_runs.withColumn(
        "target_date", F.array_max(F.array_except(weekdays, holiday_dates))
    )


def session_coverage(
    prices: DataFrame, holidays: DataFrame, exchange: Exchange = NEW_YORK
) -> DataFrame:
    """Count rows, tickers and late-arriving tickers for each session or stored date.

    A ticker is late if its bar was first loaded after the trade date. An outage shows up as a low
    ticker count, a duplicate load as more rows than tickers, and a load for a non-trading day as a
    date where ``is_session`` is false.
    """
    daily_counts = (
        prices.groupBy(*BAR_KEY)
        .agg(F.count("*").alias("copies"), F.min("run_ts").alias("first_load"))
        .groupBy("trade_date")
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("tickers"),
            F.count_if(exchange.local_date("first_load") > F.col("trade_date")).alias(
                "late_tickers"
            ),
        )
    )
    coverage = (
        sessions_in_price_range(prices, holidays)
        .toDF("trade_date")
        .join(daily_counts, "trade_date", "full")
    )
    return with_session_flag(coverage.fillna(0), holidays).select(
        "trade_date", "is_session", "stored_rows", "tickers", "late_tickers"
    )


def find_missing_session_dates(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return ``ticker, trade_date, gap_id`` for each session missing from a ticker's history.

    Only dates between consecutive rows are exploded, avoiding a cross join of tickers and sessions.
    A row on a non-trading day can start or end a history, but does not split a gap.
    """
    trade_date = F.col("trade_date")
    is_first_or_last = F.isnull(series.lag(trade_date)) | F.isnull(
        series.lead(trade_date)
    )
    gap_bounds = (
        with_session_flag(current_bars_by_ticker(prices).select(*BAR_KEY), holidays)
        .withColumn("bounds_gaps", F.col("is_session") | is_first_or_last)
        .filter("bounds_gaps")
        .withColumn("previous", series.lag(trade_date))
    )
    missing_sessions = trading_sessions(
        gap_bounds, F.date_add("previous", 1), F.date_sub(trade_date, 1), holidays
    )
    return missing_sessions.select(
        "ticker",
        F.col("session_date").alias("trade_date"),
        F.col("previous").alias("gap_id"),
    )


def find_session_gaps(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return one row per range of consecutive sessions missing from a ticker's history."""
    return (
        find_missing_session_dates(prices, holidays)
        .groupBy("ticker", "gap_id")
        .agg(
            F.min("trade_date").alias("gap_start"),
            F.max("trade_date").alias("gap_end"),
            F.count("*").alias("sessions_missing"),
        )
        .drop("gap_id")
    )
