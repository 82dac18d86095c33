"""DuckDB SQL that states what several jobs return, for testing them.

Each ``.sql`` file in ``sql/`` is named for what it computes; the mapping
below binds the job names to those files. The SQL reads the input tables as
views named after them.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# job name -> SQL file (without suffix)
JOB_SQL = {
    "current_reports": "current_reports",
    "build_weekly_panel": "weekly_panel",
    "reports_per_year": "reports_per_year",
    "reports_per_ward": "reports_per_ward",
    "reports_per_type": "reports_per_type",
    "top_report_types": "top_report_types",
    "ranked_wards": "ranked_wards",
    "observed_date_spine": "observed_date_spine",
    "report_table_summary": "report_table_summary",
    "suspect_ward_years": "suspect_ward_years",
    "week_coverage": "week_coverage",
    "check_report_constraints": "check_report_constraints",
    "filter_reports_to_grid": "cleaned_reports",
    "weekly_counts": "weekly_counts",
    "invalid_coordinate_count": "invalid_coordinate_count",
    "daily_type_counts": "daily_type_counts",
    "arrest_share_by_type": "arrest_share_by_type",
}


def load_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def expected_sql() -> dict[str, str]:
    return {job: load_sql(name) for job, name in JOB_SQL.items()}
