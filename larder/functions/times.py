"""Time helpers that do not depend on the session time zone.

Timestamps are instants; these helpers work in microseconds since 1970 UTC,
so a job gives the same days and hours whatever ``spark.sql.session.timeZone``
the cluster runs with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def utc_moment(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> Column:
    """A timestamp literal for a UTC wall-clock time."""
    moment = dt.datetime(year, month, day, hour, minute, second, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp()) * 1_000_000))


def moment_from_text(text: str) -> Column:
    """A timestamp literal from ISO text; a missing offset is read as UTC."""
    moment = dt.datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date_start(day: Column | str) -> Column:
    """The timestamp of 00:00 UTC on a date."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in hours, as a fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def days_since_epoch(ts: Column | str) -> Column:
    """A timestamp as fractional days since 1970-01-01 00:00 UTC."""
    return F.unix_micros(_col(ts)) / F.lit(float(MICROS_PER_DAY))
