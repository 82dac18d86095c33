"""Readers for the report export, CSV update drops and the other input tables."""

from panelcast.sources.reports import (
    CSV_NAMES,
    EXPORT_NAMES,
    NOT_NULL_COLUMNS,
    REPORT_COLUMNS,
    parse_drop_lines,
    read_report_csv,
    read_reports,
    read_table,
    report_schema,
)

__all__ = [
    "CSV_NAMES",
    "EXPORT_NAMES",
    "NOT_NULL_COLUMNS",
    "REPORT_COLUMNS",
    "parse_drop_lines",
    "read_report_csv",
    "read_reports",
    "read_table",
    "report_schema",
]
