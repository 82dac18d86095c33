import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.plans import panel as P
from panelcast.plans.common import cleaned_reports, panel_inputs


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW incident_reports AS SELECT * FROM '{data_dir}/incident_reports.parquet'")
    return con.sql(sql).df()


def test_panel_conserves_reports_and_is_dense(spark, small_dir):
    r = P.reconcile_stage_counts(spark, small_dir).first()
    assert r.sum_n_current == r.n_filtered_reports
    i = panel_inputs(spark, small_dir)
    weeks = i.spine.select(F.col("Date")).selectExpr(
        "year(date_sub(Date, dayofweek(Date) - 1)) * 100 + "
        "floor((dayofyear(date_sub(Date, dayofweek(Date) - 1)) - 1) / 7) + 1 AS yw").distinct().count()
    assert r.n_weekly_grid_rows == weeks * i.wards.count() * i.top_types.count()
    assert r.n_filtered_reports == cleaned_reports(spark, small_dir).count()


def test_weekly_grid_ids_are_smallest_daily_ids(spark, small_dir):
    i = panel_inputs(spark, small_dir)
    from panelcast.operators import panel as OP
    daily = OP.dense_grid(i.spine, i.wards, i.top_types)
    assert daily.select("id").distinct().count() == daily.count()
    assert daily.agg(F.min("id"), F.max("id")).first() == (1, daily.count())
    weekly = OP.weekly_grid(i.spine, i.wards, i.top_types)
    from panelcast.functions.calendar import yearweek
    expect = daily.groupBy(yearweek("Date").alias("Yearweek"), "Ward", "Primary_Type").agg(
        F.min("id").alias("ID"))
    diff = weekly.select("Yearweek", "Ward", "Primary_Type", "ID").exceptAll(expect)
    assert diff.count() == 0


def test_top_types_tie_break_and_count(spark, small_dir):
    top = P.top_report_types(spark, small_dir).orderBy("id").collect()
    assert len(top) == 12
    pairs = [(-r.N_records, r.Primary_Type) for r in top]
    assert pairs == sorted(pairs)


def test_splits_are_disjoint_complete_and_reproducible(spark, small_dir):
    rows = P.training_rows(P.weekly_panel(spark, small_dir)).cache()
    total = rows.count()
    by = {r.split: r["count"] for r in rows.groupBy("split").count().collect()}
    assert sum(by.values()) == total
    assert rows.where((F.col("split") == "valid") & (F.col("Date") < "2023-01-20")).count() == 0
    early = rows.where(F.col("Date") < "2023-01-20")
    share = early.where(F.col("split") == "train").count() / early.count()
    assert abs(share - 0.667) < 0.02
    noise = rows.select(F.max(F.abs(F.col("N_next_noisy") - F.col("N_next")))).first()[0]
    assert noise <= 0.25
    again = P.training_rows(P.weekly_panel(spark, small_dir)).repartition(5)
    assert again.exceptAll(rows).count() == 0


def test_forecast_pivot_drops_days_missing_a_type(spark):
    daily = spark.createDataFrame(
        [("2018-01-01", "THEFT", 3), ("2018-01-01", "NARCOTICS", 1), ("2018-01-01", "WEAPONS VIOLATION", 2),
         ("2018-12-01", "THEFT", 5), ("2018-12-01", "NARCOTICS", 1)],
        "d string, Primary_Type string, N long").select(
        F.to_date("d").alias("Date"), F.lit("2018").alias("Year"), F.lit("01").alias("Week"),
        F.lit("0").alias("Weekday"), "Primary_Type", "N")
    out = P.forecast_series_of(daily).collect()
    assert len(out) == 1 and out[0].THEFT == 3 and out[0].split == "train"


def test_sample_is_partition_free_and_exactly_twenty(spark, small_dir):
    a = P.sample_reports(spark, small_dir)
    ids = [r.ID for r in a.collect()]
    assert len(ids) == len(set(ids)) == 20
    cleaned = cleaned_reports(spark, small_dir)
    assert a.select("ID").exceptAll(cleaned.select("ID")).count() == 0
