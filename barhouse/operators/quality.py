"""Data quality checks that count and report failures instead of raising."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.validity import any_of
from barhouse.operators.calendar import with_session_flag
from barhouse.operators.skew import split_hot_keys
from barhouse.schemas import BAR_FIELDS, BAR_KEY, PRICE_FIELDS

DUPLICATE_CHECK = "duplicate_check"
FRESHNESS_CHECK = "data_is_up_to_date"

# Freshness threshold in calendar days, just long enough to cover a weekend.
MAX_AGE_DAYS = 3

# Plausible (min, max) range for each momentum feature.
RETURN_BOUNDS = {"return_20d": (-1, 5), "return_50d": (-1, 10)}

_DRIFT_TOLERANCE = 1e-6


def _count_freshness_failures(today: date, max_age_days: int) -> Column:
    is_fresh = F.max("trade_date") >= today - timedelta(days=max_age_days)
    return F.when(is_fresh, 0).otherwise(1).cast("long").alias(FRESHNESS_CHECK)


def _count_duplicate_keys() -> Column:
    return F.count_if(F.col("count") > 1).alias(DUPLICATE_CHECK)


def _unpivot_failure_counts(totals: DataFrame) -> DataFrame:
    """Unpivot a single row of failure counts into one row per check."""
    return totals.unpivot([], None, "test_name", "failures")


def _build_status_report(totals: DataFrame) -> DataFrame:
    status = F.when(F.col("failures") == 0, "PASS").otherwise("FAIL")
    return _unpivot_failure_counts(totals).withColumn("status", status)


def _mart_checks() -> dict[str, Column]:
    """Return the failure condition for each row-level mart check."""
    return {
        "null_check": any_of(F.isnull(name) for name in (*BAR_KEY, "close")),
        "valid_values": any_of(
            ~F.col(c).between(*bounds) for c, bounds in RETURN_BOUNDS.items()
        ),
        "volume_check": F.col("volume") <= 0,
    }


def quality_report(
    mart: DataFrame, today: date, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Run all five mart checks in a single scan and return ``test_name, failures, status``."""
    checks = _mart_checks()
    per_key = mart.groupBy(*BAR_KEY).agg(
        F.count("*").alias("count"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    failures = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in checks)
    return _build_status_report(
        per_key.agg(
            _count_duplicate_keys(),
            *failures,
            _count_freshness_failures(today, max_age_days),
        )
    )


def _run_row_check(mart: DataFrame, name: str) -> DataFrame:
    return _unpivot_failure_counts(
        mart.agg(F.count_if(_mart_checks()[name]).alias(name))
    )


def duplicate_check(mart: DataFrame) -> DataFrame:
    """Count duplicate keys. Each key counts once, regardless of how many rows share it."""
    return _unpivot_failure_counts(
        mart.groupBy(*BAR_KEY).count().agg(_count_duplicate_keys())
    )


def null_check(mart: DataFrame) -> DataFrame:
    """Count rows with a null ticker, date or close."""
    return _run_row_check(mart, "null_check")


def valid_values(mart: DataFrame) -> DataFrame:
    """Count rows with a return outside :data:`RETURN_BOUNDS`. Null returns pass."""
    return _run_row_check(mart, "valid_values")


def volume_check(mart: DataFrame) -> DataFrame:
    """Count rows with zero or negative volume. Null volumes pass."""
    return _run_row_check(mart, "volume_check")


def data_is_up_to_date(
    mart: DataFrame, today: date, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Report one failure if the mart is empty or its latest date is older than ``max_age_days``."""
    return _unpivot_failure_counts(
        mart.agg(_count_freshness_failures(today, max_age_days))
    )


def _price_checks() -> dict[str, Column]:
    """Return the failure condition for each row-level price check."""
    high, low = F.col("high"), F.col("low")
    outside_range = any_of(
        (F.col(c) > high) | (F.col(c) < low) for c in ("open", "close")
    )
    return {
        "null_check": any_of(F.isnull(name) for name in BAR_FIELDS),
        "price_check": any_of(F.col(name) <= 0 for name in PRICE_FIELDS),
        "range_check": (high < low) | outside_range,
        "volume_check": F.col("volume") <= 0,
        "calendar_check": ~F.col("is_session"),
    }


def _with_duplicate_flag(prices: DataFrame, rows_per_task: int) -> DataFrame:
    """Add the ``key_repeats`` flag. Hot keys are always duplicates, so they skip the shuffle."""
    regular, hot = split_hot_keys(prices, BAR_KEY, rows_per_task)
    flagged = regular.withColumn(
        "key_repeats", F.count("*").over(Window.partitionBy(*BAR_KEY)) > 1
    )
    if hot is not None:
        flagged = flagged.unionByName(hot.withColumn("key_repeats", F.lit(True)))
    return flagged


def failed_prices(
    prices: DataFrame, holidays: DataFrame, rows_per_task: int = 50_000
) -> DataFrame:
    """Return distinct price rows that fail a check, with their ``copies`` and ``failed_tests``."""
    checks = {DUPLICATE_CHECK: F.col("key_repeats"), **_price_checks()}
    failed_tests = F.array_compact(
        F.array(*(F.when(c, name) for name, c in checks.items()))
    )
    flagged = with_session_flag(_with_duplicate_flag(prices, rows_per_task), holidays)
    return (
        flagged.filter(any_of(checks.values()))
        .groupBy(*flagged.columns)
        .agg(F.count("*").alias("copies"))
        .select(*prices.columns, "copies", failed_tests.alias("failed_tests"))
    )


def price_quality_report(
    prices: DataFrame, failed_rows: DataFrame, today: date
) -> DataFrame:
    """Aggregate the :func:`failed_prices` output by check and add a price table freshness check."""

    def when_failed(name: str, value: Column) -> Column:
        return F.when(F.array_contains("failed_tests", name), value)

    totals = failed_rows.agg(
        F.count_distinct(when_failed(DUPLICATE_CHECK, F.struct(*BAR_KEY))).alias(
            DUPLICATE_CHECK
        ),
        *(
            F.coalesce(F.sum(when_failed(name, F.col("copies"))), F.lit(0)).alias(name)
            for name in _price_checks()
        ),
    )
    is_stale = prices.agg(_count_freshness_failures(today, MAX_AGE_DAYS)).scalar()
    return _build_status_report(totals.withColumn(FRESHNESS_CHECK, is_stale))


def drift_audit(
    stored: DataFrame, expected: DataFrame, counters: Mapping[str, str]
) -> DataFrame:
    """Count a stored table's missing rows and mismatched values against ``expected``, per date.

    ``counters`` maps each compared column to its mismatch count column. Values mismatch if only
    one is null, or if they differ by more than 1e-6 in both absolute and relative terms.
    """

    def is_mismatch(name: str) -> Column:
        stored_val = F.col("stored")[name]
        expected_val = F.col(name)
        exceeds_tolerance = F.abs(
            stored_val - expected_val
        ) > _DRIFT_TOLERANCE * F.greatest(F.lit(1.0), F.abs(expected_val))
        return F.isnotnull("stored") & (
            (stored_val.isNull() != expected_val.isNull()) | exceeds_tolerance
        )

    actual = stored.select(*BAR_KEY, F.struct(*counters).alias("stored"))
    return (
        expected.join(actual, list(BAR_KEY), "left")
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("expected_rows"),
            F.count_if(F.isnull("stored")).alias("missing_rows"),
            *(
                F.count_if(is_mismatch(name)).alias(counter)
                for name, counter in counters.items()
            ),
        )
    )
