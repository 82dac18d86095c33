"""Named jobs over the report export: load, key, validate, profile and summarise.

Every job reduces the export to *current reports* (one row per id, the
version with the greatest parsed ``updated_on``) where its question is
about reports rather than export rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_fields, parse_report_time, yearweek
from panelcast.operators.constraints import check_constraints
from panelcast.operators.keys import dense_key
from panelcast.plans.common import current_reports_of, save_table, with_event_time
from panelcast.sources.reports import EXPORT_NAMES, NOT_NULL_COLUMNS, TABLES, read_reports, read_table


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export under its declared schema into table crimes with a dense ID_key.

    NOT NULL violations are counted into table crimes_constraint_report; no
    row is dropped for them. The returned rows are the stored table read back.
    """
    reports = read_reports(spark, data_dir)
    save_table(spark, check_constraints(reports, "id", NOT_NULL_COLUMNS), "crimes_constraint_report")
    keyed = dense_key(reports, "ID_key", stable_input=True)
    return save_table(spark, keyed.select("ID_key", *EXPORT_NAMES), "crimes")


def check_report_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key and NOT NULL violations of the export against its declared schema."""
    return check_constraints(read_reports(spark, data_dir), "id", NOT_NULL_COLUMNS)


def describe_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and Spark types of every input table, one row per table and column."""
    rows = []
    for name in TABLES:
        for pos, field in enumerate(read_table(spark, data_dir, name).schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export reduced to the current version of each report, values unchanged."""
    return current_reports_of(spark, data_dir)


def assign_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1-based key per current report, by parsed event time (unparseable last), then id."""
    cur = current_reports_of(spark, data_dir).select(
        "id", parse_report_time("date").alias("_ts"))
    keyed = dense_key(cur, "key", order=[F.col("_ts").asc_nulls_last(), F.col("id").asc()])
    return keyed.select("id", "key")


# Validation rules for current reports; a report failing none of them is clean.
def _rules() -> dict[str, F.Column]:
    ts = parse_report_time("date")
    lat, lon = F.col("latitude"), F.col("longitude")
    return {
        "bad_coordinates": ~F.coalesce((lat > 30) & (lon < -80), F.lit(False)),
        "bad_date": ts.isNull(),
        "bad_type": F.col("primary_type") != F.upper(F.trim(F.col("primary_type"))),
        "bad_ward": ~F.coalesce(F.col("ward").between(1, 50), F.lit(False)),
        "year_mismatch": F.coalesce(F.year(ts) != F.col("year"), F.lit(False)),
    }


def validated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports with ``reasons``: the sorted list of failed rules."""
    rules = _rules()
    failed = [F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())]
    reasons = F.filter(F.array(*failed), lambda x: x.isNotNull())
    return current_reports_of(spark, data_dir).withColumn("reasons", reasons)


def quarantine_bad_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split current reports into tables clean_reports and quarantined_reports.

    Returns one row per current report with its failed rules (empty when clean).
    """
    checked = save_table(spark, validated_reports(spark, data_dir), "validated_reports")
    save_table(spark, checked.where(F.size("reasons") == 0).drop("reasons"), "clean_reports")
    save_table(spark, checked.where(F.size("reasons") > 0), "quarantined_reports")
    return checked.select("id", "reasons")


def report_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed event time and calendar fields of each current report."""
    cur = current_reports_of(spark, data_dir).select("id", parse_report_time("date").alias("Timestamp"))
    fields = calendar_fields("Timestamp")
    return cur.select("id", "Timestamp", *[fields[k].alias(k) for k in
                      ("Date", "Year", "Month", "Hour", "Yearweek", "Week", "Dayofweek", "Weekday")])


def report_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and current row counts, parsed date range and unparseable dates, in one row."""
    raw = read_reports(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"))
    cur = with_event_time(current_reports_of(spark, data_dir).select("id", "date"))
    stats = cur.agg(F.count(F.lit(1)).alias("n_current"), F.min("Date").alias("min_date"),
                    F.max("Date").alias("max_date"), F.count_if(F.col("Date").isNull()).alias("n_bad_dates"))
    return raw.crossJoin(stats).select(
        F.col("n_rows").cast("long"), F.col("n_current").cast("long"), "min_date", "max_date",
        F.col("n_bad_dates").cast("long"))


def _value_counts(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.groupBy(F.col(col).alias(alias)).agg(F.count(F.lit(1)).alias("N_records"))


def reports_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports per stored year."""
    return _value_counts(current_reports_of(spark, data_dir), "year", "Year")


def reports_per_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports per ward, the sentinel 0 and missing wards included."""
    return _value_counts(current_reports_of(spark, data_dir), "ward", "Ward")


def reports_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports per offence type value exactly as recorded."""
    return _value_counts(current_reports_of(spark, data_dir), "primary_type", "Primary_Type")


def suspect_ward_years(spark: SparkSession, data_dir: str, wards=(0, 28)) -> DataFrame:
    """Yearly counts of the unknown ward 0 beside a normal ward."""
    cur = current_reports_of(spark, data_dir).where(F.col("ward").isin(*wards))
    return (cur.groupBy(F.col("ward").alias("Ward"),
                        F.year(parse_report_time("date")).alias("Year"))
            .agg(F.count(F.lit(1)).alias("N_records")))


def week_coverage(spark: SparkSession, data_dir: str, early: str = "2002-10-01",
                  late: str = "2022-11-01") -> DataFrame:
    """First date and report count per week near both ends of the record."""
    cur = with_event_time(current_reports_of(spark, data_dir).select("id", "date", "ward"))
    kept = cur.where((F.col("ward") > 0) & ((F.col("Date") < F.lit(early).cast("date"))
                                            | (F.col("Date") > F.lit(late).cast("date"))))
    return (kept.groupBy(yearweek("Date").alias("Yearweek"))
            .agg(F.min("Date").alias("first_date"), F.count(F.lit(1)).alias("N_records")))


def approx_distinct_cases(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct case files per ward and year.

    ``approx_count_distinct`` keeps a fixed-size sketch per group and merges
    sketches map-side, so the cost does not grow with the number of distinct
    cases. A relative standard deviation of 1% keeps estimates well within 5%.
    """
    cur = current_reports_of(spark, data_dir).where(
        F.col("ward").isNotNull() & F.col("case_number").isNotNull())
    return (cur.groupBy(F.col("ward").alias("Ward"), F.col("year").alias("Year"))
            .agg(F.approx_count_distinct("case_number", rsd).cast("double")
                 .alias("distinct_cases_estimate")))


def approx_top_blocks(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k blocks with the most current reports, as a hot-spot list.

    Counts come from one partial-aggregated shuffle by block (a block holding
    a third of all rows costs one map-side counter, not a hot reducer), and
    the top k are taken with a distributed top-n, so no group is collected.
    The counts are exact, which satisfies any error allowance.
    """
    cur = current_reports_of(spark, data_dir).select("id", "block")
    counts = cur.groupBy("block").agg(F.count(F.lit(1)).cast("double").alias("report_count_estimate"))
    return counts.orderBy(F.col("report_count_estimate").desc(), F.col("block").asc()).limit(k)


def report_update_lag(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Freshness audit: days from event time to last update, per event year.

    Late revisions change weekly counts long after a week closes, so a team
    needs to know how long records keep moving. Per calendar year of the
    parsed event time: current reports with both times parseable, the mean
    lag in days, approximate median and 90th percentile (fixed-size sketches
    merged map-side), and the share updated more than 365 days later.
    """
    cur = current_reports_of(spark, data_dir).select(
        parse_report_time("date").alias("t0"), parse_report_time("updated_on").alias("t1"))
    # Wall-clock difference of zone-less times: no daylight-saving shift.
    lag = F.expr("timestampdiff(SECOND, t0, t1)") / F.lit(86400.0)
    rows = cur.where(F.col("t0").isNotNull() & F.col("t1").isNotNull()).select(
        F.year("t0").alias("Year"), lag.alias("lag_days"))
    return rows.groupBy("Year").agg(
        F.count(F.lit(1)).alias("n_reports"), F.avg("lag_days").alias("mean_lag_days"),
        F.percentile_approx("lag_days", 0.5, accuracy).alias("median_lag_days"),
        F.percentile_approx("lag_days", 0.9, accuracy).alias("p90_lag_days"),
        (F.count_if(F.col("lag_days") > 365) / F.count(F.lit(1))).alias("share_over_a_year"))


def arrest_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current reports with an arrest, and domestic share, per offence type and year.

    Types and years are as recorded (stored year column); flags count as set
    only when the text is exactly 'true'.
    """
    cur = current_reports_of(spark, data_dir)
    return cur.groupBy(F.col("primary_type").alias("Primary_Type"), F.col("year").alias("Year")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        (F.count_if(F.col("arrest") == "true") / F.count(F.lit(1))).alias("arrest_share"),
        (F.count_if(F.col("domestic") == "true") / F.count(F.lit(1))).alias("domestic_share"))
