"""Column expressions for dates, timestamps and exchange hours.

Calculations use epoch offsets, so results do not depend on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_second_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since UTC midnight."""
    return F.pmod(F.unix_seconds(timestamp), F.lit(_SECONDS_PER_DAY))


def floor_to(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        seconds - F.pmod(seconds, F.lit(int(interval.total_seconds())))
    )


def year_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, for example ``2026-02``."""
    return F.date_format(day, "yyyy-MM")


def is_weekday(day: Column | str) -> Column:
    """Check whether a date falls on Monday to Friday."""
    return F.weekday(day) < 5


def _second_of_day(time_of_day: time) -> int:
    return time_of_day.hour * 3600 + time_of_day.minute * 60 + time_of_day.second


@dataclass(frozen=True)
class Exchange:
    """An exchange's time zone and trading hours. Half days are treated as full days."""

    zone: str
    opens: time
    closes: time

    def local_date(self, timestamp: Column | str) -> Column:
        """Return the date of a timestamp in the exchange's time zone."""
        return utc_date(F.from_utc_timestamp(timestamp, self.zone))

    def in_trading_hours(self, timestamp: Column | str) -> Column:
        """Check whether the local time is in ``[opens, closes)``, regardless of the date."""
        second = utc_second_of_day(F.from_utc_timestamp(timestamp, self.zone))
        return (second >= _second_of_day(self.opens)) & (
            second < _second_of_day(self.closes)
        )

    def closing_instant(self, day: Column | str) -> Column:
        """Return the UTC timestamp of the market close on ``day``."""
        midnight = F.unix_date(day).cast("long") * _SECONDS_PER_DAY
        local_close = F.timestamp_seconds(midnight + _second_of_day(self.closes))
        return F.to_utc_timestamp(local_close, self.zone)


NEW_YORK = Exchange("America/New_York", opens=time(9, 30), closes=time(16))
