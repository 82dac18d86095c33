import pandas as pd
from pyspark.sql import functions as F

from panelcast.plans import history, ingest, reports
from panelcast.plans.common import with_event_time


def test_versions_follow_each_other_and_name_their_changes(spark):
    names = ingest.EXPORT_NAMES
    # Made-up versions for the test: a re-sent line, a correction with the same update time, and an unreadable time.
    sent = [(1, "A", 5, "01/01/2020 01:00:00 AM", "", 0), (1, "A", 5, "01/01/2020 01:00:00 AM", "", 0),
            (1, "B", None, "01/02/2020 01:00:00 AM", "f1", 2), (1, "B", 6, "01/02/2020 01:00:00 AM", "f1", 3),
            (1, "B", 6, "01/03/2020 01:00:00 PM", "f2", 2), (1, "C", 7, "never", "", 0), (2, None, None, "01/01/2020 01:00:00 AM", "", 0)]
    rows = spark.createDataFrame(sent, "id bigint, block string, ward smallint, updated_on string, _src_file string, _src_line bigint")
    rows = rows.select("*", *[F.lit(None).cast("string").alias(n) for n in names if n not in rows.columns],
                       ingest.parse_report_time("updated_on").alias("_updated_ts"))
    got = history.version_history(rows).orderBy("id", "valid_from").collect()
    assert [(r.id, r.block, r.ward, r.valid_from.day, r.valid_to and r.valid_to.day, r.changed_columns) for r in got] == [
        (1, "A", 5, 1, 2, []), (1, "B", 6, 2, 3, ["block", "ward"]), (1, "B", 6, 3, None, []), (2, None, None, 1, None, [])]


def test_last_versions_are_the_updated_reports(spark, data_root):
    folder = f"{data_root}/odd"
    versions = history.report_version_history(spark, folder)
    assert versions.groupBy("id", "valid_from").count().where("count > 1").isEmpty()
    last = versions.where("valid_to IS NULL").select(*ingest.EXPORT_NAMES)
    updated = ingest.ingest_report_updates(spark, folder).where(ingest.parse_report_time("updated_on").isNotNull())
    assert last.count() > 0 and last.exceptAll(updated).isEmpty() and updated.exceptAll(last).isEmpty()


def test_revised_counts_equal_a_full_recount(spark, data_root):
    folder = f"{data_root}/odd"
    sides = []
    for rows in (reports.current_reports(spark, folder), ingest.ingest_report_updates(spark, folder)):
        events = with_event_time(rows.select("ward", "primary_type", F.col("date").alias("text")), "text").toPandas()
        events = events[events.Date.notna() & events.ward.notna() & (events.ward != 0)]
        day = pd.to_datetime(events.Date)
        sunday = day - pd.to_timedelta((day.dt.weekday + 1) % 7, unit="D")
        week = sunday.dt.year * 100 + (sunday.dt.dayofyear - 1) // 7 + 1
        sides.append(events.groupby([week, events.ward.astype(int), events.primary_type.fillna("<none>")]).size())
    before, after = sides[0].align(sides[1], fill_value=0)
    want = {(*k, before[k], after[k]) for k in before.index[before != after]}
    got = history.revised_weekly_counts(spark, folder).collect()
    assert want and len(got) == len(want) and {(r[0], r[1], r[2] or "<none>", r[3], r[4]) for r in got} == want
    stored = {(r.Yearweek, r.ward, r.primary_type or "<none>"): r.n for r in spark.table("weekly_report_counts").collect()}
    assert stored == {k: n for k, n in after.items() if n}
