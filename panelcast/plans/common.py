"""Inputs shared by the named jobs: current reports, parsed times, panel dimensions."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import parse_report_time
from panelcast.operators import panel as P
from panelcast.operators.versions import latest_version
from panelcast.session import checkpoint_dir, store_path
from panelcast.sources import storage
from panelcast.sources.reports import EXPORT_NAMES, REPORT_COLUMNS, read_reports

DEFAULT = P.PanelConfig()


def newest_first(updated: str = "updated_on"):
    """Version order: greatest parsed update time first, unparseable last."""
    return [parse_report_time(updated).desc_nulls_last(), F.col(updated).desc_nulls_last()]


def current_versions(reports: DataFrame) -> DataFrame:
    """One row per report id, the version with the greatest parsed ``updated_on``."""
    return latest_version(reports, "id", newest_first()).select(*EXPORT_NAMES)


def current_reports_of(spark: SparkSession, data_dir: str, table: str = "incident_reports") -> DataFrame:
    return current_versions(read_reports(spark, data_dir, table))


def with_event_time(df: DataFrame, text_col: str = "date") -> DataFrame:
    """Add ``Timestamp`` (parsed report time) and ``Date`` columns."""
    ts = parse_report_time(text_col)
    return df.withColumn("Timestamp", ts).withColumn("Date", F.to_date("Timestamp"))


EVENT_COLUMNS = ["id", "ward", "primary_type", "latitude", "longitude"]


def current_events(spark: SparkSession, data_dir: str, table: str = "incident_reports") -> DataFrame:
    """Current reports with parsed times, stored once per version of ``table``, in one part per ``event_year``.

    Everything about the panel reads these rows, so the table is shuffled by id and
    its times are parsed once, and filters on ``event_year`` skip whole files.
    """
    tag = storage.fingerprint(spark, f"{data_dir.rstrip('/')}/{table}.parquet")
    marker = store_path(spark, "cache", tag, "current_events.json")
    if not storage.exists(spark, marker):
        folder = store_path(spark, "cache", tag, f"current_events-{uuid.uuid4().hex}")
        events = with_event_time(current_reports_of(spark, data_dir, table).select("date", *EVENT_COLUMNS))
        (events.select(*EVENT_COLUMNS, "Timestamp", F.col("Date").alias("event_date"), F.year("Date").alias("event_year"))
         .write.partitionBy("event_year").parquet(folder))
        storage.create_new(spark, marker, folder)  # of several jobs at once, the first one's folder is used
    schema = ", ".join([*(f"{n} {t}" for n, _, t in REPORT_COLUMNS if n in EVENT_COLUMNS),
                        "Timestamp timestamp_ntz, event_date date, event_year int"])
    stored = spark.read.schema(schema).parquet(storage.read_text(spark, marker))
    return stored.withColumnRenamed("event_date", "Date")


@dataclass
class PanelInputs:
    """The daily cube and the three panel dimensions derived from it."""

    cube: DataFrame
    top_types: DataFrame
    wards: DataFrame
    spine: DataFrame
    config: P.PanelConfig


def panel_inputs(spark: SparkSession, data_dir: str, config: P.PanelConfig = DEFAULT,
                 table: str = "incident_reports") -> PanelInputs:
    """The panel inputs of the current reports in ``table``."""
    return inputs_of(current_events(spark, data_dir, table), config)


def inputs_of(events: DataFrame, config: P.PanelConfig = DEFAULT) -> PanelInputs:
    """Aggregate reports with a parsed ``Date`` once into a checkpointed daily cube, then derive the dims.

    The cube is the single pass over report rows for everything count-based
    in the panel; checkpointing it cuts the lineage so the several branches
    that read it never re-run the scan and the version shuffle.
    """
    cube = P.daily_cube(events, "Date", "ward", "primary_type")
    checkpoint_dir(events.sparkSession)
    cube = cube.checkpoint(eager=True)
    top = P.top_categories(cube, "Primary_Type", config.top_k)
    wards = P.ranked_regions(cube, "Ward")
    spine = P.date_spine(cube, "Date", config.start, config.end)
    return PanelInputs(cube, top, wards, spine, config)


def cleaned_reports(spark: SparkSession, data_dir: str, inputs: PanelInputs | None = None,
                    config: P.PanelConfig = DEFAULT, table: str = "incident_reports") -> DataFrame:
    """Current reports of valid wards and top types inside the window, with time fields."""
    from panelcast.functions.calendar import week_label, yearweek

    inputs = inputs or panel_inputs(spark, data_dir, config, table)
    years = F.year(F.lit(config.start).cast("date")), F.year(F.lit(config.end).cast("date"))
    kept = (current_events(spark, data_dir, table).where(F.col("event_year").between(*years) & (F.col("Date") >= F.lit(config.start).cast("date"))
                      & (F.col("Date") < F.lit(config.end).cast("date"))
                      & F.col("ward").isNotNull() & (F.col("ward") != 0))
            .join(F.broadcast(inputs.top_types.select(F.col("Primary_Type").alias("primary_type"))),
                  "primary_type", "left_semi"))
    yw = yearweek("Date")
    return kept.select(
        F.col("id").alias("ID"), "Timestamp", "Date", F.year("Timestamp").alias("Year"),
        F.month("Timestamp").alias("Month"), week_label(yw).alias("Week"), yw.alias("Yearweek"),
        F.hour("Timestamp").alias("Hour"), F.col("ward").alias("Ward"),
        F.col("primary_type").alias("Primary_Type"), F.col("latitude").alias("Latitude"),
        F.col("longitude").alias("Longitude"))


def weekly_panel_from(inputs: PanelInputs) -> DataFrame:
    """The dense weekly panel with N_change, N_current and N_next."""
    grid = P.weekly_grid(inputs.spine, inputs.wards, inputs.top_types)
    counts = P.weekly_cube_counts(inputs.cube, inputs.spine, inputs.wards, inputs.top_types)
    filled = P.zero_fill(grid, counts)
    return P.lead_lag_features(filled, ["Ward", "Primary_Type"])


def save_table(spark: SparkSession, df: DataFrame, name: str,
               partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder, let the view ``name`` refer to it and return the stored rows.

    Earlier results of the same name stay readable, and a failed write leaves
    the view as it was.
    """
    path = store_path(spark, "tables", name, uuid.uuid4().hex)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = spark.read.parquet(path)
    if partition_by:
        stored = stored.select(*df.columns)
    stored.createOrReplaceTempView(name)
    return stored
