"""What a data team publishes each week: next week's predicted counts, and the tables behind them."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.models import regression as R
from panelcast.models.registry import ModelRegistry
from panelcast.models.search import Options, search
from panelcast.operators import panel as P
from panelcast.operators.keys import dense_key
from panelcast.operators.partitioning import spread
from panelcast.plans.common import (
    DEFAULT,
    cleaned_reports,
    inputs_of,
    panel_inputs,
    save_table,
    weekly_panel_from,
    with_event_time,
)
from panelcast.plans.ingest import ingest_report_updates
from panelcast.plans.models import KEY, TRAINING_PARTITIONS
from panelcast.plans.panel import daily_counts_of, forecast_series_of, mapping_subset_of, training_rows
from panelcast.sources.database import Publication
from panelcast.sources.reports import EXPORT_NAMES, read_reports


def next_week_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's predicted count for every ward and offence type, from the newest reports.

    The update drops are applied first. Weeks count up to the last full one, and a new
    model learns from all of them whose next week is known. It is stored under
    ``model_handle``; the predictions are those of the stored model (table next_week_outlook).
    """
    reports = with_event_time(ingest_report_updates(spark, data_dir).select("date", "ward", "primary_type").withColumnRenamed(
        "date", "text"), "text")
    last = reports.agg(F.max("Date").alias("last"))
    end = last.select(F.date_sub("last", F.dayofweek("last") - 1).cast("string")).first()[0]
    inputs = inputs_of(reports, dataclasses.replace(DEFAULT, end=end or DEFAULT.end))
    panel = spread(weekly_panel_from(inputs), *KEY, partitions=TRAINING_PARTITIONS)
    options = Options(deny=["linear_regression"], scored_folds=1)
    found = search(panel, KEY, options, target="N_next")
    reg = ModelRegistry.for_data(spark, data_dir)
    handle = reg.new_handle("panel.weekly")
    reg.save_artifact(found.model, f"model-{handle}")
    reg.register([{"model_handle": handle, "train_table_name": "panel.weekly", "task": "regression",
                   "algorithm": found.algorithm, "target_column": "N_next", "options": options.as_json(found.features),
                   "optimization_score": found.scores()[found.algorithm], "artifact": f"model-{handle}"}])
    predicted = R.predict(reg.load_handle(handle), latest_week(inputs), "N_next_predict")
    return save_table(spark, predicted.select("Ward", "Primary_Type", "Date", "N_current", "N_change", "N_next_predict",
                                              F.lit(handle).alias("model_handle")), "next_week_outlook")


def latest_week(inputs) -> DataFrame:
    """The last week of every series, which the panel lacks because nobody knows its next count yet."""
    grid = P.weekly_grid(inputs.spine, inputs.wards, inputs.top_types)
    filled = P.zero_fill(grid, P.weekly_cube_counts(inputs.cube, inputs.spine, inputs.wards, inputs.top_types))
    series = Window.partitionBy("Ward", "Primary_Type").orderBy("Date")
    change = F.col("N_current") - F.lag("N_current").over(series)
    return (filled.withColumn("N_change", change).withColumn("later", F.lead("Date").over(series))
            .where(F.col("later").isNull()).drop("later"))


def publish_report_tables(spark: SparkSession, data_dir: str, database: str = "incident_reports") -> DataFrame:
    """Publish the report, panel and series tables in one named database, and count each as found there."""
    publication = Publication(spark, database)
    inputs = panel_inputs(spark, data_dir)
    publication.add("crimes", dense_key(read_reports(spark, data_dir), "ID_key", stable_input=True)
                    .select("ID_key", *EXPORT_NAMES))
    cleaned = publication.add("crimes_filtered", cleaned_reports(spark, data_dir, inputs))
    weekly = publication.add("weekly_crimes", weekly_panel_from(inputs))
    series = forecast_series_of(daily_counts_of(mapping_subset_of(cleaned)))
    for rows, prefix, names in ((training_rows(weekly), "", ("train", "test", "valid")),
                                (series, "forecast_", ("train", "test"))):
        for name in names:
            publication.add(prefix + name, rows.where(F.col("split") == name).drop("split"))
    publication.finish()
    counts = [spark.table(f"`{database}`.`{name}`").select(F.lit(name).alias("table_name")) for name in publication.tables]
    found = counts[0]
    for more in counts[1:]:
        found = found.unionAll(more)
    names = spark.createDataFrame([(n,) for n in publication.tables], "table_name string")
    return names.join(found.groupBy("table_name").agg(F.count("*").alias("n")), "table_name", "left").select(
        "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"))
