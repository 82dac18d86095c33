"""Calendar expressions used throughout the panel jobs.

All of them are native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report times are zone-less 12-hour text such as "07/04/2016 01:15:00 PM".
REPORT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_time(c: str | Column, fmt: str = REPORT_TIME_FORMAT) -> Column:
    """Parse 12-hour report text to ``timestamp_ntz``; bad text gives NULL.

    ``try_to_timestamp`` alone interprets the text in the session zone, which
    moves wall times that fall in a daylight-saving gap. It is used only as
    the validity guard: the branch that produces the value parses straight to
    a zone-less timestamp, so the wall time is kept as written.
    """
    col = _col(c)
    pattern = F.lit(fmt)
    return F.when(F.try_to_timestamp(col, pattern).isNotNull(),
                  F.to_timestamp_ntz(col, pattern))


def yearweek(date: str | Column) -> Column:
    """Sunday-based year-week ``YYYYWW``.

    With S the Sunday on or before the date, the value is
    ``year(S) * 100 + (dayofyear(S) - 1) div 7 + 1``; days before a year's
    first Sunday belong to the last week of the previous year.
    """
    d = _col(date)
    sunday = F.date_sub(d, F.dayofweek(d) - 1)
    return (F.year(sunday) * 100 + F.floor((F.dayofyear(sunday) - 1) / 7).cast("int") + 1).cast("int")


def week_label(yw: str | Column) -> Column:
    """The two-digit week part of a year-week, as text."""
    return F.substring(_col(yw).cast("string"), 5, 2)


def label(c: str | Column, width: int = 2) -> Column:
    """Number as text of at least ``width`` digits, so models treat it as a category."""
    text = _col(c).cast("string")
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def calendar_fields(ts: str | Column) -> dict[str, Column]:
    """Date, Year, Month, Hour, Yearweek, Week, Dayofweek and Weekday of a timestamp."""
    t = _col(ts)
    d = F.to_date(t)
    yw = yearweek(d)
    return {
        "Date": d,
        "Year": F.year(t),
        "Month": F.month(t),
        "Hour": F.hour(t),
        "Yearweek": yw,
        "Week": week_label(yw),
        "Dayofweek": F.dayofweek(d),
        "Weekday": F.weekday(d),
    }
