"""Calendar helpers that do not depend on the session time zone.

Business dates are UTC calendar dates and audit times are UTC instants, so
these helpers compute them from epoch units rather than through the session
zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_time_on(date: Column, hour: int = 6) -> Column:
    """The instant ``date hh:00`` UTC, e.g. a run date's 06:00 load time."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * F.lit(86400) + F.lit(hour * 3600))


def to_instant(value) -> _dt.datetime:
    """Parse an instant given as ``datetime`` or ISO text; naive values are UTC."""
    if isinstance(value, str):
        text = value.strip().replace(" UTC", "").replace("Z", "+00:00")
        value = _dt.datetime.fromisoformat(text)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value


def instant_lit(value) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    inst = to_instant(value)
    micros = int(inst.timestamp()) * 1_000_000 + inst.microsecond
    return F.timestamp_micros(F.lit(micros))


def to_day(value) -> _dt.date:
    """Parse a business date given as ``date`` or ``yyyy-mm-dd`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(to_day(value))
