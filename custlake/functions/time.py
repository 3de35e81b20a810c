"""UTC-anchored time helpers, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF = dt.date(2026, 6, 30)


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def utc_midnight(day: dt.date | str) -> dt.datetime:
    """The instant at 00:00 UTC of a calendar day."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def utc_instant(value: dt.datetime | str) -> dt.datetime:
    """An instant; naive values and text are taken as UTC."""
    v = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    return v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)


def lookback_cutoff(as_of: dt.date | str, days: int) -> dt.datetime:
    """Midnight UTC at the start of the day ``days`` before ``as_of``."""
    return utc_midnight(as_date(as_of) - dt.timedelta(days=days))


def parse_utc_minutes(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` text as a UTC instant; text that does not parse gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mmX"))


def plus_seconds(ts: Column, seconds: Column) -> Column:
    """A timestamp moved by a (possibly fractional) number of seconds, rounded to whole seconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.round(seconds).cast("long") * F.lit(1_000_000))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
