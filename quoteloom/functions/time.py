"""Store time.

The store keeps ``datetime`` as wall-clock time in one configured zone
(``db_tz``), without a zone (TIMESTAMP_NTZ).  Feed rows carry instants
(TIMESTAMP).  Every conversion here goes through epoch microseconds and
``convert_timezone`` with explicit zones, so results never depend on the
session or host time zone, and all of it stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DB_TZ = "UTC"

# 'YYYY-MM-DD HH:MM:SS' with an optional fraction of up to six digits.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# The same followed by a UTC offset '+HH:MM' of at most 18 hours: an instant.
ZONED_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?)(\+(?:(?:0\d|1[0-7]):[0-5]\d|18:00))$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_micros(wall) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, as a zone-free number."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(wall))


def truncate_wall(wall, unit: str) -> Column:
    """Start of the ``minute`` or ``hour`` that holds a wall-clock time, whatever the session's zone."""
    if unit not in ("minute", "hour"):
        raise ValueError(f"unknown unit: {unit}")
    wall = _col(wall)
    minutes = F.minute(wall) if unit == "hour" else F.lit(0)
    return wall - F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.extract(F.lit("SECOND"), wall))


def utc_wall_clock(instant) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) of an instant (TIMESTAMP)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), _epoch())


def to_store_time(instant, db_tz: str = DEFAULT_DB_TZ) -> Column:
    """Wall-clock time in ``db_tz`` at which ``instant`` happens."""
    utc = utc_wall_clock(instant)
    if db_tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(db_tz), utc)


def from_store_time(store_time, db_tz: str = DEFAULT_DB_TZ) -> Column:
    """The instant at which a clock in ``db_tz`` shows ``store_time``."""
    wall = _col(store_time)
    utc = wall if db_tz == "UTC" else F.convert_timezone(F.lit(db_tz), F.lit("UTC"), wall)
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), utc))


def rezone(store_time, from_tz: str, to_tz: str) -> Column:
    """Re-express a wall-clock time of ``from_tz`` as wall-clock time in ``to_tz``."""
    if from_tz == to_tz:
        return _col(store_time)
    return F.convert_timezone(F.lit(from_tz), F.lit(to_tz), _col(store_time))


def parse_bound(text, db_tz: str = DEFAULT_DB_TZ) -> Column:
    """Turn range-bound text into a store time, or null when it fits no form.

    ``YYYY-MM-DD HH:MM:SS[.ffffff]`` is already wall-clock time in ``db_tz``;
    the same text ending in ``+HH:MM`` is an instant and is moved to ``db_tz``.
    """
    t = _col(text)
    naive = t.try_cast("timestamp_ntz")
    wall = F.regexp_extract(t, ZONED_PATTERN, 1).try_cast("timestamp_ntz")
    offset = F.regexp_extract(t, ZONED_PATTERN, 3)
    return (
        F.when(t.rlike(WALL_CLOCK_PATTERN), naive)
        .when(t.rlike(ZONED_PATTERN), F.convert_timezone(offset, F.lit(db_tz), wall))
    )
