"""What reports said at any time, and which published counts the update drops change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import yearweek
from panelcast.plans.common import current_events, save_table, with_event_time
from panelcast.plans.ingest import apply_drops, bad_lines, drop_lines, ranked_export, ranked_lines, report_store
from panelcast.sources.reports import EXPORT_NAMES, read_reports

WEEKLY_GROUP = ["Yearweek", "ward", "primary_type"]


def report_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each report and the time it was current (table report_versions).

    Bad drop lines go to the table report_versions_quarantine.
    """
    lines = drop_lines(spark, data_dir)
    save_table(spark, bad_lines(lines), "report_versions_quarantine")
    sent = ranked_export(read_reports(spark, data_dir)).unionByName(ranked_lines(lines.where(F.size("bad_reasons") == 0)))
    return save_table(spark, version_history(sent), "report_versions")


def version_history(sent: DataFrame) -> DataFrame:
    """Sent versions in order of their update time, with validity and the columns that each one changed.

    Versions without a readable update time are left out. Of several with the same one, the
    last in file and line order counts. Both windows use the one shuffle by report id.
    """
    by_id = Window.partitionBy("id")
    sending = by_id.orderBy("_updated_ts", "_src_file", "_src_line", "updated_on")
    kept = (sent.where(F.col("_updated_ts").isNotNull())
            .withColumn("_next", F.lead("_updated_ts").over(sending))
            .where(F.col("_next").isNull() | (F.col("_next") != F.col("_updated_ts"))))
    compared = sorted(set(EXPORT_NAMES) - {"id", "updated_on"})
    before = F.lag(F.struct(*compared)).over(by_id.orderBy("_updated_ts"))
    changes = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared])
    return kept.withColumn("_before", before).select(
        *EXPORT_NAMES, F.col("_updated_ts").alias("valid_from"), F.col("_next").alias("valid_to"),
        F.when(F.col("_before").isNull(), F.array().cast("array<string>"))
        .otherwise(F.array_compact(changes)).alias("changed_columns"))


def revised_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks, wards and types whose published count the update drops change.

    The export's counts are stored as table weekly_report_counts. Only reports that a drop
    replaced are counted again: each leaves its old group and enters its new one. The stored
    counts are then published anew with these changes.
    """
    published = save_table(spark, weekly_report_counts(current_events(spark, data_dir)), "weekly_report_counts")
    store = report_store(spark, data_dir)
    replaced = with_event_time(store.table(apply_drops(spark, data_dir, store)).where("_src_file != ''")
                               .select("id", "ward", "primary_type", F.col("date").alias("text")), "text")
    former = current_events(spark, data_dir).join(replaced.select("id"), "id", "left_semi")
    revised = revise_counts(published, weekly_report_counts(former), weekly_report_counts(replaced))
    stored = save_table(spark, revised, "weekly_report_counts_revised")
    save_table(spark, stored.where("n_after > 0").select(*WEEKLY_GROUP, F.col("n_after").alias("n")), "weekly_report_counts")
    return stored.where("n_before != n_after")


def weekly_report_counts(events: DataFrame) -> DataFrame:
    """Reports per Sunday-based week, known ward and type, as ``n``."""
    return (events.where(F.col("Date").isNotNull() & (F.col("ward") != 0))
            .groupBy(yearweek("Date").alias("Yearweek"), "ward", "primary_type").agg(F.count("*").alias("n")))


def revise_counts(published: DataFrame, left: DataFrame, entered: DataFrame) -> DataFrame:
    """``n_before`` and ``n_after`` of every group, given the counts of reports that left and entered it."""
    def part(counts, before, after):
        return counts.select(*WEEKLY_GROUP, (F.col("n") * before).alias("n_before"), (F.col("n") * after).alias("n_after"))

    return (part(published, 1, 1).unionAll(part(left, 0, -1)).unionAll(part(entered, 0, 1))
            .groupBy(*WEEKLY_GROUP).agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")))
