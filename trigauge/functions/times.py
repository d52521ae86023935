"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, timestamp_micros, unix_micros

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def utc_hour(instant: Column | str) -> Column:
    """Truncate ``instant`` to the start of its UTC hour."""
    return timestamp_micros(_floor_to(unix_micros(instant), _MICROS_PER_HOUR))


def utc_day_number(instant: Column | str) -> Column:
    """Return the UTC date of ``instant`` as days since the Unix epoch (1970-01-01)."""
    return F.round(
        _floor_to(unix_micros(instant), _MICROS_PER_DAY) / _MICROS_PER_DAY
    ).cast("int")


def _floor_to(micros: Column, unit: int) -> Column:
    return micros - pmod(micros, lit(unit))
