"""Jobs over the CSV update drops: parse, profile, and upsert into the reports table.

The upsert keeps, per report id, the version with the greatest parsed
``updated_on``; ties go to the later drop file, then the larger line number,
and export rows are older than any drop line. That order is total, so
applying several drops at once gives the same table as applying them one by
one in file-name order, and re-applying a drop changes nothing. Progress is
recorded as numbered commits under the store root: a version's table and
quarantine become visible only once its commit marker exists, so a stopped
run leaves no half-applied drop and a restart picks up the drops that no
commit lists.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import parse_report_time
from panelcast.operators.versions import latest_version
from panelcast.plans.common import current_versions
from panelcast.session import store_path
from panelcast.sources import storage
from panelcast.sources.reports import (
    CSV_NAMES,
    EXPORT_NAMES,
    REPORT_COLUMNS,
    parse_drop_lines,
    read_reports,
    read_table,
)


def drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of the drops (the header, line 1, is skipped), parsed and judged."""
    lines = read_table(spark, data_dir, "report_updates").where(F.col("line_no") > 1)
    return parse_drop_lines(lines)


def parse_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drop record under the declared 22-column schema; bad fields become NULL."""
    return drop_lines(spark, data_dir).select("file_name", "line_no", *CSV_NAMES)


def infer_report_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw drop column: narrowest type, longest value, precision, nullability.

    The fields of all lines are exploded to (position, value) and profiled in
    one partial-aggregated pass; nothing is collected but the 22 result rows.
    """
    table = read_table(spark, data_dir, "report_updates")
    n = len(REPORT_COLUMNS)
    raw_schema = ", ".join(f"`c{i}` string" for i in range(n))
    opts = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    header = (table.where(F.col("line_no") == 1)
              .agg(F.min_by("line", "file_name").alias("line"))
              .select(F.from_csv("line", raw_schema, opts).alias("h"))
              .select(F.posexplode(F.array(*[F.col(f"h.c{i}") for i in range(n)])).alias("pos", "name")))
    fields = (table.where(F.col("line_no") > 1)
              .select(F.from_csv("line", raw_schema, opts).alias("f"))
              .select(F.posexplode(F.array(*[F.col(f"f.c{i}") for i in range(n)])).alias("pos", "v")))
    v = F.col("v")
    filled = v.isNotNull() & (v != "")
    is_int = v.rlike(r"^-?[0-9]+$")
    is_dec = v.rlike(r"^-?[0-9]+(\.[0-9]+)?$")

    def fits(cond):
        return F.bool_and(F.when(filled, F.coalesce(cond, F.lit(False))).otherwise(F.lit(True)))

    before = F.length(F.regexp_extract(v, r"^-?([0-9]+)", 1))
    after = F.length(F.regexp_extract(v, r"\.([0-9]+)$", 1))
    prof = fields.groupBy("pos").agg(
        F.count_if(~filled).alias("n_empty"),
        F.count_if(filled).alias("n_filled"),
        F.max(F.when(filled, F.length(v))).alias("max_length"),
        fits(is_int & F.expr("try_cast(v AS smallint)").isNotNull()).alias("f_small"),
        fits(is_int & F.expr("try_cast(v AS int)").isNotNull()).alias("f_int"),
        fits(is_int & F.expr("try_cast(v AS bigint)").isNotNull()).alias("f_big"),
        fits(is_dec).alias("f_dec"),
        F.max(F.when(filled & is_dec, before)).alias("dec_before"),
        F.max(F.when(filled & is_dec, after)).alias("dec_scale"))
    some = F.col("n_filled") > 0
    precision = F.col("dec_before") + F.col("dec_scale")
    inferred = (F.when(some & F.col("f_small"), "smallint").when(some & F.col("f_int"), "int")
                .when(some & F.col("f_big"), "bigint").when(some & F.col("f_dec") & (precision <= 38), "decimal")
                .otherwise("string"))
    is_decimal = inferred == "decimal"
    return (header.join(prof, "pos", "left").select(
        (F.col("pos") + 1).cast("int").alias("position"),
        F.replace(F.col("name"), F.lit(" "), F.lit("_")).alias("column_name"),
        inferred.alias("inferred_type"),
        F.coalesce(F.col("max_length"), F.lit(0)).cast("int").alias("max_length"),
        F.when(is_decimal, precision).cast("int").alias("precision"),
        F.when(is_decimal, F.col("dec_scale")).cast("int").alias("scale"),
        F.coalesce(F.col("n_empty"), F.lit(0)).cast("long").alias("n_empty"),
        (F.coalesce(F.col("n_empty"), F.lit(0)) > 0).alias("nullable")))


# ---- upsert --------------------------------------------------------------------------

_RANK_COLS = ["_updated_ts", "_src_file", "_src_line"]


def ranked_export(reports: DataFrame) -> DataFrame:
    """Export rows with their place in the version order: older than any drop line of the same update time."""
    return reports.select(
        *EXPORT_NAMES, parse_report_time("updated_on").alias("_updated_ts"),
        F.lit("").alias("_src_file"), F.lit(0).cast("long").alias("_src_line"))


def ranked_lines(good: DataFrame) -> DataFrame:
    """Good drop lines as report versions with their place in the version order."""
    return good.select(*[F.col(c).alias(e) for c, e in zip(CSV_NAMES, EXPORT_NAMES)],
                       parse_report_time("Updated_On").alias("_updated_ts"),
                       F.col("file_name").alias("_src_file"), F.col("line_no").alias("_src_line"))


def merge_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by id: the greatest (updated time, file name, line number) wins."""
    order = [F.col("_updated_ts").desc_nulls_last(), F.col("_src_file").desc(),
             F.col("_src_line").desc()]
    return latest_version(current.unionByName(incoming), "id", order)


def bad_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: judged lines that can't be applied, with every reason."""
    return lines.where(F.size("bad_reasons") > 0).select(
        "file_name", "line_no", "line", F.col("bad_reasons").alias("reasons"))


class ReportStore:
    """Versioned reports table plus quarantine under one folder of the store root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> list[dict]:
        names = [n for n in storage.list_names(self.spark, f"{self.root}/_commits") if n.endswith(".json")]
        return [json.loads(storage.read_text(self.spark, f"{self.root}/_commits/{n}")) for n in names]

    def last_commit(self) -> dict | None:
        commits = self._commits()
        return max(commits, key=lambda c: c["version"]) if commits else None

    def applied_drops(self) -> set[str]:
        return {d for c in self._commits() for d in c["drops"]}

    def table(self, commit: dict) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/table/v{commit['version']:06d}")

    def quarantine(self) -> DataFrame | None:
        versions = [c["version"] for c in self._commits() if c["drops"]]
        if not versions:
            return None
        paths = [f"{self.root}/quarantine/v{v:06d}" for v in versions]
        return self.spark.read.parquet(*paths)

    def commit(self, table: DataFrame, quarantine: DataFrame | None, drops: list[str]) -> dict:
        prev = self.last_commit()
        version = 0 if prev is None else prev["version"] + 1
        table.write.mode("overwrite").parquet(f"{self.root}/table/v{version:06d}")
        if quarantine is not None:
            quarantine.write.mode("overwrite").parquet(f"{self.root}/quarantine/v{version:06d}")
        commit = {"version": version, "drops": drops}
        storage.write_marker(self.spark, f"{self.root}/_commits/{version:06d}.json", json.dumps(commit))
        return commit


def report_store(spark: SparkSession, data_dir: str, name: str = "reports") -> ReportStore:
    """The store for one export: keyed by the export's files, so new drops resume it."""
    tag = storage.fingerprint(spark, f"{data_dir.rstrip('/')}/incident_reports.parquet")
    return ReportStore(spark, store_path(spark, "ingest", f"{name}-{tag}"))


def apply_drops(spark: SparkSession, data_dir: str, store: ReportStore,
                max_drops_per_commit: int | None = None) -> dict:
    """Apply every drop that no commit lists yet; returns the last commit.

    Drops are taken in file-name order, optionally a bounded number per
    commit so that a long backlog is applied in resumable steps.
    """
    commit = store.last_commit()
    if commit is None:
        commit = store.commit(ranked_export(current_versions(read_reports(spark, data_dir))), None, [])
    lines = drop_lines(spark, data_dir)
    done = store.applied_drops()
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    pending = [n for n in names if n not in done]
    step = max_drops_per_commit or max(len(pending), 1)
    for i in range(0, len(pending), step):
        batch = pending[i:i + step]
        chunk = lines.where(F.col("file_name").isin(batch))
        good = chunk.where(F.size("bad_reasons") == 0)
        bad = bad_lines(chunk)
        merged = merge_versions(store.table(commit), ranked_lines(good))
        commit = store.commit(merged, bad, batch)
    return commit


def ingest_report_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV drops into the reports table; the merged table, one row per id.

    The quarantine of bad lines (file_name, line_no, line, reasons) is
    available as the temporary view ``report_quarantine``.
    """
    store = report_store(spark, data_dir)
    commit = apply_drops(spark, data_dir, store)
    q = store.quarantine()
    if q is not None:
        q.createOrReplaceTempView("report_quarantine")
    return store.table(commit).select(*EXPORT_NAMES)
