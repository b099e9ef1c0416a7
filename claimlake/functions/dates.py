"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def age_days365(dob: Column | str, as_of: dt.date | str) -> Column:
    """Whole years as floor(days / 365); NULL birth date gives NULL."""
    days = F.datediff(date_lit(as_of), _c(dob))
    return F.floor(days / F.lit(365)).cast("bigint")


def age_calendar(dob: Column | str, as_of: dt.date | str) -> Column:
    """Completed calendar years: floor(months between / 12)."""
    months = F.months_between(date_lit(as_of), _c(dob), roundOff=False)
    return F.floor(months / F.lit(12)).cast("bigint")


def month_start(year: Column | str, month: Column | str) -> Column:
    """Day 1 of the month; NULL when either part is NULL."""
    return F.make_date(_c(year), _c(month), F.lit(1))


def length_of_stay(admission: Column | str, discharge: Column | str, when: Column) -> Column:
    """Days from admission to discharge where ``when`` holds and both exist."""
    a, d = _c(admission), _c(discharge)
    return F.when(when & a.isNotNull() & d.isNotNull(), F.datediff(d, a).cast("bigint"))
