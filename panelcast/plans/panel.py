"""Named jobs that build the weekly panel and its intermediate stages.

Each job takes a session and the folder holding the input tables and returns
a DataFrame. Stages are the ones a data team inspects: the top offence types,
the valid wards, the observed date spine, the daily and weekly grids, the
cleaned report table, weekly counts and the zero-filled panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.random import seeded_uniform
from panelcast.operators import panel as P
from panelcast.operators.medians import exact_medians
from panelcast.operators.splits import jitter, split_by_cutoff_and_share
from panelcast.plans.common import (
    DEFAULT,
    cleaned_reports,
    panel_inputs,
    save_table,
    weekly_panel_from,
)


def top_report_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 most frequent offence types over all current reports (table top_crimes)."""
    inputs = panel_inputs(spark, data_dir)
    return save_table(spark, inputs.top_types.select("Primary_Type", "N_records", "id"), "top_crimes")


def ranked_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ward other than NULL and 0, ranked by report count (table top_wards)."""
    inputs = panel_inputs(spark, data_dir)
    return save_table(spark, inputs.wards.select("Ward", "N_records", "id"), "top_wards")


def observed_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates with at least one report inside the analysis window (table all_dates)."""
    return save_table(spark, panel_inputs(spark, data_dir).spine, "all_dates")


def ward_type_date_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed date x valid ward x top type (table grid)."""
    i = panel_inputs(spark, data_dir)
    return save_table(spark, P.dense_grid(i.spine, i.wards, i.top_types), "grid")


def filter_reports_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reports: valid ward, top type, inside the window (table crimes_filtered)."""
    return save_table(spark, cleaned_reports(spark, data_dir), "crimes_filtered")


def weekly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily grid rolled up to Sunday weeks (table weekly_grid)."""
    i = panel_inputs(spark, data_dir)
    return save_table(spark, P.weekly_grid(i.spine, i.wards, i.top_types), "weekly_grid")


def weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reports per week, ward and type, with the smallest id, year and week."""
    cleaned = cleaned_reports(spark, data_dir)
    return (cleaned.groupBy("Yearweek", "Ward", "Primary_Type")
            .agg(F.count(F.lit(1)).alias("N_events"), F.min("ID").alias("ID"),
                 F.min("Year").alias("Year"))
            .withColumn("Week", P.week_text("Yearweek")))


def zero_filled_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly grid with report counts, zero where none (table current_crimes)."""
    i = panel_inputs(spark, data_dir)
    grid = P.weekly_grid(i.spine, i.wards, i.top_types)
    counts = P.weekly_cube_counts(i.cube, i.spine, i.wards, i.top_types)
    return save_table(spark, P.zero_fill(grid, counts), "current_crimes")


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly panel as a DataFrame, without storing it."""
    return weekly_panel_from(panel_inputs(spark, data_dir))


def build_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense weekly panel per ward and type with change, current and next counts.

    Stored as table weekly_crimes.
    """
    return save_table(spark, weekly_panel(spark, data_dir), "weekly_crimes")


def training_rows(panel: DataFrame, config: P.PanelConfig = DEFAULT) -> DataFrame:
    """Panel rows with the jittered target and their split (train, test or valid)."""
    key = ["Ward", "Primary_Type", "Date"]
    noisy = jitter(panel, "N_next", config.seed, key)
    return split_by_cutoff_and_share(noisy, "Date", config.valid_from, config.train_share,
                                     config.seed, key)


def prepare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with a jittered target, split into stored train, test and valid tables.

    Returns the rows of all three with their split; a summary of each table's
    count and date range is stored as table split_summary.
    """
    rows = training_rows(weekly_panel(spark, data_dir))
    stored = save_table(spark, rows, "training_rows", partition_by=["split"])
    for name in ("train", "test", "valid"):
        save_table(spark, stored.where(F.col("split") == name).drop("split"), name)
    summary = stored.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.min("Date").alias("min_date"),
                                          F.max("Date").alias("max_date"))
    save_table(spark, summary, "split_summary")
    return stored


def reconcile_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts across the panel stages, to confirm the panel conserves reports."""
    i = panel_inputs(spark, data_dir)
    n_current = i.cube.agg(F.sum("N").cast("long").alias("n_current_reports"))
    # Counted from the reports themselves, not from the cube that feeds the panel.
    n_filtered = cleaned_reports(spark, data_dir, i).agg(F.count(F.lit(1)).alias("n_filtered_reports"))
    n_grid = P.dense_grid(i.spine, i.wards, i.top_types).agg(F.count(F.lit(1)).alias("n_grid_rows"))
    grid = P.weekly_grid(i.spine, i.wards, i.top_types)
    counts = P.weekly_cube_counts(i.cube, i.spine, i.wards, i.top_types)
    filled = P.zero_fill(grid, counts)
    n_weekly = grid.agg(F.count(F.lit(1)).alias("n_weekly_grid_rows"))
    sum_current = filled.agg(F.sum("N_current").cast("long").alias("sum_n_current"))
    panel = P.lead_lag_features(filled, ["Ward", "Primary_Type"])
    panel_stats = panel.agg(F.count(F.lit(1)).alias("n_panel_rows"),
                            F.sum("N_current").cast("long").alias("sum_panel_n_current"))
    one_row = (n_current.crossJoin(n_filtered).crossJoin(n_grid).crossJoin(n_weekly)
               .crossJoin(sum_current).crossJoin(panel_stats))
    return one_row.select(
        "n_current_reports",
        "n_filtered_reports",
        "n_grid_rows",
        F.col("n_weekly_grid_rows").cast("long"),
        F.coalesce("sum_n_current", F.lit(0)).cast("long").alias("sum_n_current"),
        F.col("n_panel_rows").cast("long"),
        F.coalesce("sum_panel_n_current", F.lit(0)).cast("long").alias("sum_panel_n_current"))


def invalid_coordinate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reports without a plausible position (NULL counts as invalid)."""
    c = cleaned_reports(spark, data_dir)
    ok = F.coalesce((F.col("Latitude") > 30) & (F.col("Longitude") < -80), F.lit(False))
    agg = c.agg(F.count(F.lit(1)).alias("n_rows"),
                F.count_if(~ok).alias("n_invalid"))
    return agg.select(F.col("n_rows").cast("long"), F.col("n_invalid").cast("long"),
                      F.when(F.col("n_rows") > 0, F.col("n_invalid") / F.col("n_rows"))
                      .cast("double").alias("invalid_share"))


def sample_reports(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 17) -> DataFrame:
    """Exactly n cleaned reports (all when fewer), chosen by a seeded hash of the id.

    Ordering by a hash of the key is a reproducible uniform draw that does not
    depend on partitioning; Spark runs it as a distributed top-n.
    """
    c = cleaned_reports(spark, data_dir)
    u = seeded_uniform(seed, "sample", "ID")
    return c.orderBy(u, F.col("ID")).limit(n)


def series_slice(spark: SparkSession, data_dir: str, ward: str = "28",
                 primary_type: str = "THEFT") -> DataFrame:
    """One ward's weekly series of one type from the panel, in date order."""
    panel = weekly_panel(spark, data_dir).where(
        (F.col("Ward") == ward) & (F.col("Primary_Type") == primary_type))
    w = Window.partitionBy("Ward", "Primary_Type").orderBy("Date")
    return panel.select(F.row_number().over(w).cast("long").alias("position"), *panel.columns)


def mapping_subset_of(cleaned: DataFrame, years=(2014, 2019),
                      types=("THEFT", "NARCOTICS", "WEAPONS VIOLATION")) -> DataFrame:
    return cleaned.where(F.col("Year").between(*years) & F.col("Primary_Type").isin(*types)
                         & (F.col("Latitude") > 20) & (F.col("Longitude") < -45))


def mapping_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reports of three types in 2014-2019 with plausible coordinates."""
    return mapping_subset_of(cleaned_reports(spark, data_dir))


def daily_counts_of(subset: DataFrame) -> DataFrame:
    return (subset.groupBy("Date", "Primary_Type")
            .agg(F.count(F.lit(1)).alias("N"), F.max("Week").alias("Week"))
            .select("Date", F.year("Date").cast("string").alias("Year"), "Week",
                    F.weekday("Date").cast("string").alias("Weekday"), "Primary_Type", "N"))


def daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mapping subset counted per day and type (table crimes_daily)."""
    return save_table(spark, daily_counts_of(mapping_subset(spark, data_dir)), "crimes_daily")


SERIES = {"THEFT": "THEFT", "NARCOTICS": "NARCOTICS", "WEAPONS VIOLATION": "WEAPONS_VIOLATION"}


def forecast_series_of(daily: DataFrame, cutoff: str = "2018-10-15") -> DataFrame:
    """Pivot daily counts to one row per day holding all three series, with its split."""
    wide = (daily.groupBy("Date", "Year", "Week", "Weekday")
            .pivot("Primary_Type", list(SERIES)).agg(F.first("N")))
    for src, dst in SERIES.items():
        wide = wide.withColumnRenamed(src, dst)
    wide = wide.dropna(subset=list(SERIES.values()))
    return wide.select("Date", "Year", "Week", "Weekday",
                       *[F.col(c).cast("long").alias(c) for c in SERIES.values()],
                       F.when(F.col("Date") <= F.lit(cutoff).cast("date"), F.lit("train"))
                       .otherwise(F.lit("test")).alias("split"))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_series_of(daily_counts_of(mapping_subset(spark, data_dir)))


def build_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three city-wide daily series for 2014-2019, pivoted and split at 2018-10-15.

    Stores crimes_filtered_sub, forecast_train, forecast_test and a summary
    of each split's count and date range (forecast_split_summary).
    """
    subset = save_table(spark, mapping_subset(spark, data_dir), "crimes_filtered_sub")
    series = forecast_series_of(daily_counts_of(subset))
    stored = save_table(spark, series, "forecast_series")
    save_table(spark, stored.where("split = 'train'").drop("split"), "forecast_train")
    save_table(spark, stored.where("split = 'test'").drop("split"), "forecast_test")
    save_table(spark, stored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("Date").alias("min_date"),
        F.max("Date").alias("max_date")), "forecast_split_summary")
    return stored


def centered_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned report's position relative to the median of all cleaned positions."""
    positions = save_table(spark, cleaned_reports(spark, data_dir).where(
        F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()).select(
        "ID", "Ward", F.col("Latitude").cast("double"), F.col("Longitude").cast("double")), "report_positions")
    middle = exact_medians(positions, "Latitude", "lat_ref").crossJoin(
        exact_medians(positions, "Longitude", "lon_ref"))
    return (positions.crossJoin(F.broadcast(middle))
            .select("ID", "Ward", (F.col("Latitude") - F.col("lat_ref")).alias("delta_Latitude"),
                    (F.col("Longitude") - F.col("lon_ref")).alias("delta_Longitude")))


def ward_label_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map label per ward at the median of its centred positions."""
    c = centered_coordinates(spark, data_dir).withColumn("half", F.col("delta_Longitude") / 2)
    return exact_medians(c, "half", "label_x", ["Ward"]).join(
        exact_medians(c, "delta_Latitude", "label_y", ["Ward"]), "Ward")


def panel_rows_as_json(spark: SparkSession, data_dir: str,
                       config: P.PanelConfig = DEFAULT) -> DataFrame:
    """Validation panel rows rendered as JSON input records for single-row scoring."""
    panel = weekly_panel(spark, data_dir).where(F.col("Date") >= F.lit(config.valid_from).cast("date"))
    record = F.to_json(F.struct(
        "ID", F.date_format("Date", "yyyy-MM-dd").alias("Date"), "Year", "Week", "Ward",
        "Primary_Type", "N_change", "N_current", "N_next"), {"ignoreNullFields": "false"})
    return panel.select("Ward", "Primary_Type", "Date", record.alias("record"))
