"""Timestamp arithmetic that is independent of the session time zone.

Casts, `to_date` and `date_trunc` use the session time zone, which can shift dates and alter
local times that fall in a daylight saving time gap.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_now() -> datetime:
    return datetime.now(UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def exact_literal(value: Any) -> Column:
    """Create a literal column. Unlike `lit`, this treats a naive datetime as a `timestamp_ntz`."""
    if isinstance(value, datetime):
        return F.expr(
            f"TIMESTAMP_LTZ '{as_utc(value)}'"
            if value.tzinfo
            else f"TIMESTAMP_NTZ '{value}'"
        )
    return F.expr(f"DATE '{value}'") if isinstance(value, date) else F.lit(value)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def timestamp_ntz_to_micros(timestamp_ntz: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since 1970-01-01 00:00:00."""
    seconds = (timestamp_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def micros_to_timestamp_ntz(micros: Column) -> Column:
    """Convert epoch microseconds to a `timestamp_ntz`. Inverse of `timestamp_ntz_to_micros`."""
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL 1 MICROSECOND") * micros
    )


def timestamp_ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a `timestamp_ntz` to a `timestamp`, interpreting it as UTC."""
    return F.timestamp_micros(timestamp_ntz_to_micros(timestamp_ntz))


def truncate_to_seconds(timestamp_ntz: Column, seconds: int = 1) -> Column:
    """Truncate a `timestamp_ntz` to a multiple of `seconds`. For example, 3600 truncates to the hour."""
    remainder_micros = F.pmod(
        timestamp_ntz_to_micros(timestamp_ntz), F.lit(seconds * MICROS_PER_SECOND)
    )
    return timestamp_ntz - F.expr("INTERVAL 1 MICROSECOND") * remainder_micros
