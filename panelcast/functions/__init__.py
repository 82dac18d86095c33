"""Column-expression helpers: time parsing, calendar fields, seeded randomness, JSON."""

from panelcast.functions.calendar import (
    REPORT_TIME_FORMAT,
    calendar_fields,
    label,
    parse_report_time,
    week_label,
    yearweek,
)
from panelcast.functions.random import seeded_uniform

__all__ = [
    "REPORT_TIME_FORMAT",
    "calendar_fields",
    "label",
    "parse_report_time",
    "seeded_uniform",
    "week_label",
    "yearweek",
]
