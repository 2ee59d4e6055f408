"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")


def whole_days_between(later: Column, earlier: Column) -> Column:
    """floor((later - earlier) / 24 hours) for two timestamps."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(_MICROS_PER_DAY))


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def months_between_starts(later_month: Column, earlier_month: Column) -> Column:
    """Whole calendar months from one month start to another."""
    return ((F.year(later_month) - F.year(earlier_month)) * 12
            + F.month(later_month) - F.month(earlier_month)).cast("int")


def in_month_of(d: Column | str, as_of: dt.date | None) -> Column:
    """True when ``d`` lies in the calendar month of ``as_of`` (today when None).

    Written as a half-open date range so the predicate reaches the Parquet scan.
    """
    d = F.col(d) if isinstance(d, str) else d
    anchor = F.current_date() if as_of is None else F.lit(as_of)
    start = F.trunc(anchor, "month")
    return (d >= start) & (d < F.add_months(start, 1))
