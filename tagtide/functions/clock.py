"""Timestamp arithmetic on ``timestamp_ntz`` values interpreted as UTC.

These functions are independent of the session time zone. Spark's ``date_trunc``, ``timestampdiff`` and
``unix_micros`` convert such values through that zone, which shifts them around DST transitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    floor,
    lit,
    make_dt_interval,
    pmod,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _epoch_seconds(timestamp: Column | str) -> Column:
    return (_to_column(timestamp) - _epoch()).cast("decimal(18, 6)")


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = _to_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return (_epoch_seconds(timestamp) * MICROS_PER_SECOND).cast("long")


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return _epoch() + expr("INTERVAL '0.000001' SECOND") * _to_column(micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` precedes ``start``."""
    return epoch_micros(end) - epoch_micros(start)


def plus_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a fixed number of seconds to ``timestamp``."""
    return _to_column(timestamp) + make_dt_interval(secs=lit(seconds))


def slot_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned interval of length ``seconds`` that contains ``timestamp``."""
    return floor(floor(_epoch_seconds(timestamp)).cast("long") / seconds)


def slot_start(index: Column | str, seconds: int) -> Column:
    """Return the interval start time for an ``index`` produced by ``slot_index``."""
    return from_epoch_micros(_to_column(index) * (seconds * MICROS_PER_SECOND))


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned interval of length ``seconds``."""
    return slot_start(slot_index(timestamp, seconds), seconds)


def from_instant(instant: Column | str) -> Column:
    """Convert a time-zone-aware ``timestamp``, as used by watermarks and Kafka, to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(unix_micros(instant))
