"""Week bucketing.

Series are weekly with weeks starting on Tuesday by default (a pandas ``W-MON`` period
ends on Monday, so it starts on Tuesday).  The weekday is a parameter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")


def week_start(ts: Column | str, week_day: str = "TUE") -> Column:
    """The ``week_day`` on or before the calendar date of ``ts`` (null stays null)."""
    day = week_day.upper()[:3]
    if day not in WEEKDAYS:
        raise ValueError(f"unknown weekday {week_day!r}")
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_sub(F.next_day(F.to_date(col), day), 7)
