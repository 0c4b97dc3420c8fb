"""Validation checks for vendor bars."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from barhouse.schemas import BAR_FIELDS, BAR_KEY

NO_KEY = "no_key"
EMPTY = "empty"
INCOMPLETE = "incomplete"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions)


def is_finite(field: str) -> Column:
    """Check that a field is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.isnotnull(field) & (F.abs(field) < math.inf)


def has_key() -> Column:
    """Check that the ticker and trade date are both non-null."""
    return all_of(F.isnotnull(name) for name in BAR_KEY)


def is_empty() -> Column:
    """Check whether all OHLCV fields are null or NaN, the vendor's marker for a missing bar."""
    return all_of(F.isnull(field) | F.isnan(field) for field in BAR_FIELDS)


def is_complete() -> Column:
    """Check that all OHLCV fields are finite."""
    return all_of(is_finite(field) for field in BAR_FIELDS)


def is_storable() -> Column:
    """Check that a bar has the non-null key and finite values that the price table requires."""
    return has_key() & is_complete()


def rejection_reason() -> Column:
    """Return the reason for a bar's first failed check, or null if the bar is valid."""
    return (
        F.when(~has_key(), NO_KEY)
        .when(is_empty(), EMPTY)
        .when(~is_complete(), INCOMPLETE)
    )


def bad_fields() -> Column:
    """Return the comma-separated names of the OHLCV fields that are not finite."""
    return F.concat_ws(",", *(F.when(~is_finite(field), field) for field in BAR_FIELDS))
