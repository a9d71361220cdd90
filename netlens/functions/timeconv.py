"""Time conversions that do not depend on the session time zone.

Timestamps here are ``TIMESTAMP_NTZ`` wall-clock values in UTC and ``clock``
columns are epoch seconds, so conversions go through the NTZ epoch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def ntz_to_epoch(ts: Column) -> Column:
    """A UTC ``TIMESTAMP_NTZ`` to whole epoch seconds (floored)."""
    return F.floor(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts) / F.lit(1_000_000)).cast("bigint")


def ntz_to_micros(ts: Column) -> Column:
    """A UTC ``TIMESTAMP_NTZ`` to epoch microseconds."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)


def hour_start(seconds: Column) -> Column:
    """The UTC hour containing an epoch second, as ``TIMESTAMP_NTZ``."""
    return epoch_to_ntz(F.floor(seconds / F.lit(3600)).cast("bigint") * F.lit(3600))


def start_of(unit: str, ts: Column) -> Column:
    """The HOUR or DAY that holds a ``TIMESTAMP_NTZ``, by its own wall clock."""
    seconds = F.lit({"HOUR": 3600, "DAY": 86400}[unit])
    return epoch_to_ntz(F.floor(ntz_to_epoch(ts) / seconds).cast("bigint") * seconds)


def _moved(ts: Column, move: Callable[[Column, str], Column], zone: str) -> Column:
    """``ts`` moved by a function of Spark that looks the zone up once, not for every row as ``convert_timezone`` does."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(move(F.timestamp_micros(ntz_to_micros(ts)), zone)), F.expr(_EPOCH))


def to_local(ts: Column, zone: str) -> Column:
    """A UTC ``TIMESTAMP_NTZ`` as the wall clock of a time zone shows it."""
    return _moved(ts, F.from_utc_timestamp, zone)


def from_local(ts: Column, zone: str) -> Column:
    """A zone's wall clock as UTC.

    A time that the clocks show twice is the first of both; one that they
    skip is the moment at which they are put forward.
    """
    return _moved(ts, F.to_utc_timestamp, zone)
