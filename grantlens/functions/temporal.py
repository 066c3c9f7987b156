"""Validity intervals and instants.

History rows are in force from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, NULL while
open). Reports look at the last whole second of a day, ``23:59:59``, so a row starting in the last
fraction of a second of that day is not yet seen. All instants are ``timestamp_ntz`` literals, built
by casting text, so nothing depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

END_OF_DAY = "23:59:59"


def as_date(value: str | date | datetime) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def as_instant(value: str | date | datetime) -> datetime:
    """A Python instant; a bare date means the start of that day."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value))


def end_of_day(day: str | date | datetime) -> datetime:
    d = as_date(day)
    return datetime(d.year, d.month, d.day, 23, 59, 59)


def start_of_day(day: str | date | datetime) -> datetime:
    d = as_date(day)
    return datetime(d.year, d.month, d.day)


def clamp_to_yesterday(day: str | date | datetime, today: str | date | datetime) -> date:
    """The earlier of ``day`` and the day before ``today``: a day still in progress is never shown."""
    if day is None:
        raise ValueError("a date is required")
    return min(as_date(day), as_date(today) - timedelta(days=1))


def days_in_range(start: str | date, end: str | date) -> list[date]:
    first, last = as_date(start), as_date(end)
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def ts(value: str | date | datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(as_instant(value).isoformat(sep=" ")).cast("timestamp_ntz")


def dt(value: str | date | datetime) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def distinct_instants(instants: Iterable[str | date | datetime]) -> list[datetime]:
    return sorted({as_instant(t) for t in instants})


def valid_at(t: Column, valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    """True when the row is in force at instant ``t``. Empty and reversed intervals never are."""
    vf, vt = F.col(valid_from), F.col(valid_to)
    return (vf <= t) & (vt.isNull() | (t < vt))


def valid_during(lo: datetime, hi: datetime, valid_from: str = "valid_from",
                 valid_to: str = "valid_to") -> Column:
    """True when the row is in force at some instant of ``[lo, hi]``; prunes scans before a
    per-instant test. Written on plain columns so Parquet receives it as a pushed filter."""
    return (F.col(valid_from) <= ts(hi)) & (F.col(valid_to).isNull() | (F.col(valid_to) > ts(lo)))


def instants_in_force(instants: Sequence[datetime], valid_from: str = "valid_from",
                      valid_to: str = "valid_to") -> Column:
    """The array of the given instants at which the row is in force (possibly empty)."""
    arr = F.array(*[ts(t) for t in instants])
    vf, vt = F.col(valid_from), F.col(valid_to)
    return F.filter(arr, lambda t: (vf <= t) & (vt.isNull() | (t < vt)))


def end_of_day_of(date_col: Column) -> Column:
    """``date_col`` at 23:59:59 as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(date_col), F.month(date_col), F.dayofmonth(date_col),
                                F.lit(23), F.lit(59), F.lit(59))
