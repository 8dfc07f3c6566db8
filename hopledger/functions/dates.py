"""Business-date helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def month_start(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def inclusive_days(since, as_of) -> int:
    """Days from ``since`` to ``as_of``, both counted."""
    return (as_date(as_of) - as_date(since)).days + 1
