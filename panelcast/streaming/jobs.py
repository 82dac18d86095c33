"""Streaming jobs. Each reads its table as a file stream, keeps progress in a checkpoint
under the store root, writes through an exactly-once sink, and returns the final table
once every available file is processed (``trigger(availableNow=True)``).

A restart with the same store root resumes from the checkpoint: files already
processed are not read again and committed batches are not applied twice.

A run takes all waiting files as one batch, so that its cost follows their size and
not their number: each batch reads and updates the job's state. ``files_per_batch``
cuts a long backlog into smaller steps, each of them resumable.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import parse_report_time, yearweek
from panelcast.operators.versions import latest_version
from panelcast.plans.catalog import unpack_payloads
from panelcast.plans.ingest import merge_versions
from panelcast.session import store_path
from panelcast.sources.reports import (
    CSV_NAMES,
    EXPORT_NAMES,
    REPORT_COLUMNS,
    parse_drop_lines,
    report_schema,
)
from panelcast.streaming.sinks import AppendTable, VersionedTable, VersionedTables


def _tag(path: str) -> str:
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def _stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one file.

    A single file is given as a one-file glob, because the file source lists
    folders; new files in a folder are picked up as they land.
    """
    from panelcast.sources import storage

    if not storage.is_dir(spark, path):
        path = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(stream_df: DataFrame, handler, checkpoint: str) -> None:
    q = (stream_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---- weekly counts with revisions -----------------------------------------------------

_CHANGE_SCHEMA = ("id bigint, ts_key bigint, txt string, yw int, ward smallint, ptype string, "
                  "o_yw int, o_ward smallint, o_ptype string")
_COUNT_SCHEMA = "Yearweek int, Ward smallint, Primary_Type string, N_events bigint"
_GROUP = ["Yearweek", "Ward", "Primary_Type"]


def _newer(a_ts, a_txt, b_ts, b_txt):
    """Version a is newer than version b (parsed time, then text; NULL b is oldest)."""
    return b_ts.isNull() | (a_ts > b_ts) | ((a_ts == b_ts) & (F.coalesce(a_txt, F.lit("")) > F.coalesce(b_txt, F.lit(""))))


def _newest_version(rows: DataFrame) -> DataFrame:
    return latest_version(rows, "id", [F.col("ts_key").desc(), F.col("txt").desc_nulls_last()])


def changed_reports(log: DataFrame, batch: DataFrame) -> DataFrame:
    """The reports whose newest version is in ``batch``, with the group that they leave (``o_*``).

    ``log`` holds the changes of all batches before, so a report's newest version
    there is its current one; ``batch`` holds (id, ts_key, txt, yw, ward, ptype) rows.
    """
    newest = _newest_version(batch)
    old = _newest_version(log.select(*newest.columns))
    old = old.select(*[F.col(c).alias(f"o_{c}") for c in old.columns])
    joined = newest.join(old, newest["id"] == old["o_id"], "left")
    return joined.where(_newer(F.col("ts_key"), F.col("txt"), F.col("o_ts_key"), F.col("o_txt"))).select(
        *newest.columns, "o_yw", "o_ward", "o_ptype")


def updated_counts(counts: DataFrame, changed: DataFrame) -> DataFrame:
    """Counts after -1 for the group that each changed report leaves and +1 for the one it joins."""
    moves = F.array(*[F.struct(F.col(f"{o}yw").alias("Yearweek"), F.col(f"{o}ward").alias("Ward"),
                               F.col(f"{o}ptype").alias("Primary_Type"), F.lit(d).cast("long").alias("N_events"))
                      for o, d in (("", 1), ("o_", -1))])
    delta = changed.select(F.inline(moves)).where(F.col("Yearweek").isNotNull())
    return (counts.unionByName(delta).groupBy(*_GROUP).agg(F.sum("N_events").alias("N_events"))
            .where(F.col("N_events") > 0))


def stream_weekly_counts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Weekly counts per ward and type over current reports, maintained from a stream.

    Each micro-batch compares its newest version per report id with the log of
    earlier changes, adds the reports that changed to the log, moves them from
    the group they leave to the one they join, and commits both together. The
    log is never rewritten, so it holds at most one row per version read.
    Unparseable update times rank lowest, and reports with an unparseable date
    belong to no group.
    """
    path = f"{data_dir.rstrip('/')}/incident_reports.parquet"
    root = store_path(spark, "streams", f"weekly_counts-log-{_tag(path)}")
    src = _stream(spark, path, report_schema(), files_per_batch)
    ts = parse_report_time("updated_on")
    versions = src.select(
        "id", F.coalesce(F.date_format(ts, "yyyyMMddHHmmss").cast("long"), F.lit(-1)).alias("ts_key"),
        F.col("updated_on").alias("txt"), yearweek(F.to_date(parse_report_time("date"))).alias("yw"),
        "ward", F.col("primary_type").alias("ptype"))
    tables = VersionedTables(spark, f"{root}/tables")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id in tables.committed():
            return
        changed = tables.write(batch_id, "changes", changed_reports(tables.log("changes", _CHANGE_SCHEMA), batch))
        tables.commit(batch_id, {"counts": updated_counts(tables.current("counts", _COUNT_SCHEMA), changed)})

    _run(versions, apply, f"{root}/checkpoint")
    return tables.current("counts", _COUNT_SCHEMA)


# ---- newest version per report from the drops ---------------------------------------

def stream_latest_reports(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Newest good version of each report from the update drops read as a stream.

    Bad lines go to a quarantine table (file_name, line_no, line, reasons);
    each micro-batch merges good lines into the table with the same total
    order as the batch upsert, so re-sent lines and replays change nothing.
    """
    path = f"{data_dir.rstrip('/')}/report_updates.parquet"
    root = store_path(spark, "streams", f"latest_reports-{_tag(path)}")
    src = _stream(spark, path, "file_name string, line_no bigint, line string", files_per_batch)
    table = VersionedTable(spark, f"{root}/table")
    quarantine = AppendTable(spark, f"{root}/quarantine")
    ranked_schema = ", ".join([f"`{n}` {t}" for n, _, t in REPORT_COLUMNS]
                              + ["_updated_ts timestamp_ntz", "_src_file string", "_src_line bigint"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.committed():
            return
        parsed = parse_drop_lines(batch.where(F.col("line_no") > 1))
        quarantine.append(batch_id, parsed.where(F.size("bad_reasons") > 0).select(
            "file_name", "line_no", "line", F.col("bad_reasons").alias("reasons")))
        good = parsed.where(F.size("bad_reasons") == 0).select(
            *[F.col(c).alias(e) for c, e in zip(CSV_NAMES, EXPORT_NAMES)],
            parse_report_time("Updated_On").alias("_updated_ts"),
            F.col("file_name").alias("_src_file"), F.col("line_no").alias("_src_line"))
        table.commit(batch_id, merge_versions(table.current(ranked_schema), good))

    _run(src, apply, f"{root}/checkpoint")
    out = table.current(ranked_schema).select(*[F.col(e).alias(c) for e, c in zip(EXPORT_NAMES, CSV_NAMES)])
    return out


# ---- scoring requests -----------------------------------------------------------------

_REQUEST_SCHEMA = "request_id bigint, model_handle string, sent_at timestamp_ntz, " \
                  "received_at timestamp_ntz, payload string"


def stream_score_requests(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Score requests once each as they arrive; late and repeated requests included.

    Streaming deduplication on request_id keeps every seen id in the state
    store (no watermark, so no request is ever dropped as late); each
    micro-batch is scored and appended once per batch id.
    """
    from panelcast.plans.models import MODEL_VERSION, score_requests

    path = f"{data_dir.rstrip('/')}/scoring_requests.parquet"
    # Scores depend on the stored models, so each model version keeps its own progress.
    root = store_path(spark, "streams", f"score_requests-{_tag(path)}-{MODEL_VERSION}")
    src = _stream(spark, path, _REQUEST_SCHEMA, files_per_batch).dropDuplicates(["request_id"])
    out = AppendTable(spark, f"{root}/scored")
    schema = ("request_id bigint, model_handle string, received_at timestamp_ntz, "
              "status string, prediction double")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id in out.committed():
            return
        batch = batch.persist()  # read for its model handles, then for its requests
        out.append(batch_id, score_requests(spark, data_dir, unpack_payloads(batch)))
        batch.unpersist()

    _run(src, apply, f"{root}/checkpoint")
    return out.read(schema)


def stream_request_counts(spark: SparkSession, data_dir: str, late_minutes: int = 10,
                          files_per_batch: int | None = None) -> DataFrame:
    """Distinct requests and late requests per model and sending hour, from the request stream.

    Deduplication by request_id precedes an hourly tumbling-window count in
    update mode; each micro-batch upserts the windows it changed. There is
    no watermark, so a request arriving days late still updates its hour.
    """
    path = f"{data_dir.rstrip('/')}/scoring_requests.parquet"
    root = store_path(spark, "streams", f"request_counts-{_tag(path)}")
    src = _stream(spark, path, _REQUEST_SCHEMA, files_per_batch).dropDuplicates(["request_id"])
    late = F.col("received_at") > F.col("sent_at") + F.expr(f"INTERVAL {late_minutes} MINUTES")
    counts = (src.groupBy("model_handle", F.window("sent_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(late).alias("n_late")))
    table = VersionedTable(spark, f"{root}/table")
    schema = "model_handle string, window_start timestamp_ntz, n_requests bigint, n_late bigint"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.committed():
            return
        upd = batch.select("model_handle", F.col("w.start").alias("window_start"),
                           F.col("n_requests").cast("long"), F.col("n_late").cast("long")).persist()
        cur = table.current(schema)
        keep = cur.join(upd.select("model_handle", "window_start"), ["model_handle", "window_start"],
                        "left_anti")
        table.commit(batch_id, keep.unionByName(upd))
        upd.unpersist()

    q = (counts.writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return table.current(schema)
