import pytest
from pyspark.sql import functions as F

from panelcast.functions.calendar import parse_report_time, yearweek
from panelcast.plans.common import current_reports_of
from panelcast.plans.ingest import ingest_report_updates
from panelcast.streaming import jobs as S
from panelcast.streaming.sinks import AppendTable, VersionedTable, VersionedTables


def test_stream_weekly_counts_equal_batch_counts(spark, small_dir):
    got = S.stream_weekly_counts(spark, small_dir)
    cur = current_reports_of(spark, small_dir)
    d = F.to_date(parse_report_time("date"))
    want = (cur.where(d.isNotNull()).groupBy(yearweek(d).alias("Yearweek"), F.col("ward").alias("Ward"),
                                           F.col("primary_type").alias("Primary_Type"))
            .agg(F.count(F.lit(1)).alias("N_events")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    again = S.stream_weekly_counts(spark, small_dir)  # resumes: nothing new, nothing counted twice
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0


def test_stream_latest_reports_agree_on_drop_ids(spark, small_dir):
    got = S.stream_latest_reports(spark, small_dir)
    assert got.select("ID").distinct().count() == got.count()
    merged = ingest_report_updates(spark, small_dir)
    joined = got.join(merged, got["ID"] == merged["id"])
    assert joined.where(got["Updated_On"] != merged["updated_on"]).count() == 0


def test_weekly_counts_over_many_batches_and_a_restart(spark, small_dir, tmp_path):
    src = spark.read.parquet(f"{small_dir}/incident_reports.parquet")
    folder = tmp_path / "tables"
    target = str(folder / "incident_reports.parquet")
    # Versions of one report land in different files, so revisions cross batches.
    first, second = src.where(F.pmod(F.col("id"), F.lit(3)) != 0), src.where(F.pmod(F.col("id"), F.lit(3)) == 0)
    first.repartition(3, F.xxhash64("updated_on")).write.parquet(target)
    got1 = S.stream_weekly_counts(spark, str(folder), files_per_batch=1)
    second.union(first.limit(50)).coalesce(1).write.mode("append").parquet(target)
    got2 = S.stream_weekly_counts(spark, str(folder), files_per_batch=1)
    cur = current_reports_of(spark, small_dir)
    d = F.to_date(parse_report_time("date"))
    want = (cur.where(d.isNotNull()).groupBy(yearweek(d).alias("Yearweek"), F.col("ward").alias("Ward"),
                                           F.col("primary_type").alias("Primary_Type"))
            .agg(F.count(F.lit(1)).alias("N_events")))
    assert got2.exceptAll(want).count() == 0 and want.exceptAll(got2).count() == 0
    assert got1.agg(F.sum("N_events")).first()[0] < got2.agg(F.sum("N_events")).first()[0]


@pytest.fixture
def batches(monkeypatch):
    """The ids of the batches that the sinks commit."""
    seen = []
    for sink, name in ((VersionedTable, "commit"), (VersionedTables, "commit"), (AppendTable, "append")):
        def noted(self, batch_id, *args, _write=getattr(sink, name)):
            seen.append(batch_id)
            return _write(self, batch_id, *args)
        monkeypatch.setattr(sink, name, noted)
    return seen


def test_request_counts_take_all_waiting_files_at_once(spark, small_dir, tmp_path, batches):
    requests = spark.read.parquet(f"{small_dir}/scoring_requests.parquet")
    for name in ("whole", "steps"):
        requests.repartition(5).write.parquet(str(tmp_path / name / "scoring_requests.parquet"))
    whole = S.stream_request_counts(spark, str(tmp_path / "whole"))
    assert set(batches) == {0}
    steps = S.stream_request_counts(spark, str(tmp_path / "steps"), files_per_batch=2)
    assert set(batches) == {0, 1, 2}
    assert whole.exceptAll(steps).count() == 0 and steps.exceptAll(whole).count() == 0


def test_weekly_counts_store_each_version_once(spark, small_dir, tmp_path):
    reports = spark.read.parquet(f"{small_dir}/incident_reports.parquet").limit(2000).localCheckpoint()
    reports.repartition(6).write.parquet(str(tmp_path / "incident_reports.parquet"))
    written = []
    write = VersionedTables.write

    def counted(self, batch_id, name, df):
        stored = write(self, batch_id, name, df)
        if name != "counts":
            written.append(stored.count())
        return stored

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTables, "write", counted)
        S.stream_weekly_counts(spark, str(tmp_path), files_per_batch=1)
    assert len(written) == 6 and reports.select("id").distinct().count() <= sum(written) <= reports.count()


def test_latest_reports_write_their_table_once_for_all_waiting_files(spark, small_dir, tmp_path, batches):
    lines = spark.read.parquet(f"{small_dir}/report_updates.parquet")
    for name in ("whole", "steps"):
        lines.repartition(4).write.parquet(str(tmp_path / name / "report_updates.parquet"))
    whole = S.stream_latest_reports(spark, str(tmp_path / "whole"))
    assert batches == [0, 0]  # the quarantine and the table
    steps = S.stream_latest_reports(spark, str(tmp_path / "steps"), files_per_batch=1)
    assert whole.exceptAll(steps).count() == 0 and steps.exceptAll(whole).count() == 0


def test_requests_of_all_waiting_files_are_scored_in_one_batch(spark, small_dir, tmp_path, batches, monkeypatch):
    def score(spark, data_dir, requests):
        return requests.select("request_id", "model_handle", "received_at", F.lit("ok").alias("status"),
                               F.lit(1.0).alias("prediction"))

    monkeypatch.setattr("panelcast.plans.models.score_requests", score)  # no model is needed to count batches
    requests = spark.read.parquet(f"{small_dir}/scoring_requests.parquet")
    requests.repartition(4).write.parquet(str(tmp_path / "scoring_requests.parquet"))
    scored = S.stream_score_requests(spark, str(tmp_path))
    assert batches == [0]
    assert scored.count() == requests.select("request_id").distinct().count()
