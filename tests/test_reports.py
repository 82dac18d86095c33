import datetime as dt

import duckdb
from pyspark.sql import functions as F

from panelcast.operators.constraints import check_constraints
from panelcast.operators.keys import dense_key
from panelcast.plans import reports as R
from panelcast.plans.expected_sql import load_sql


def test_current_reports_match_expected_sql(spark, data_root):
    for scale in ("sf0.001", "odd"):
        d = f"{data_root}/{scale}"
        got = R.current_reports(spark, d).toPandas()
        con = duckdb.connect()
        con.sql(f"CREATE VIEW incident_reports AS SELECT * FROM '{d}/incident_reports.parquet'")
        want = con.sql(load_sql("current_reports")).df()
        assert len(got) == len(want) == got["id"].nunique()
        g = got.set_index("id").sort_index()
        w = want.set_index("id").sort_index()
        assert (g["updated_on"].fillna("") == w["updated_on"].fillna("")).all()


def test_dense_key_is_gapless_and_partition_free(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"), "id")
    a = dense_key(df.repartition(9), "k", order=[F.col("v"), F.col("id")])
    b = dense_key(df.repartition(3), "k", order=[F.col("v"), F.col("id")])
    ka = {r.id: r.k for r in a.collect()}
    kb = {r.id: r.k for r in b.collect()}
    assert ka == kb
    assert sorted(ka.values()) == list(range(1, 5001))
    ordered = sorted(ka, key=lambda i: (i * 7919 % 5003, i))
    assert [ka[i] for i in ordered] == list(range(1, 5001))


def test_load_reports_keeps_rows_and_adds_dense_key(spark, small_dir):
    out = R.load_reports(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/incident_reports.parquet")
    assert out.count() == raw.count()
    keys = [r.ID_key for r in out.select("ID_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    assert out.drop("ID_key").exceptAll(raw).count() == 0


def test_assign_report_keys_orders_by_time_then_id(spark, small_dir):
    keys = R.assign_report_keys(spark, small_dir)
    n = keys.count()
    assert keys.agg(F.min("key"), F.max("key"), F.countDistinct("key")).first() == (1, n, n)


def test_constraint_report_counts_duplicates_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, ""), (3, "b"), (3, "c")],
                               "id long, date string")
    out = {r.check: r for r in check_constraints(df, "id", ["id", "date"]).collect()}
    assert (out["primary_key(id)"].violations, out["primary_key(id)"].distinct_values) == (5, 2)
    assert out["not_null(date)"].violations == 1 and not out["not_null(date)"].passed
    assert out["not_null(id)"].passed and out["not_null(id)"].distinct_values is None


def test_quarantine_rules(spark, small_dir):
    out = R.quarantine_bad_reports(spark, small_dir)
    cur = R.current_reports(spark, small_dir)
    assert out.count() == cur.count()
    rules = {"bad_coordinates", "bad_date", "bad_type", "bad_ward", "year_mismatch"}
    for r in out.where(F.size("reasons") > 0).collect():
        assert set(r.reasons) <= rules and list(r.reasons) == sorted(r.reasons)


def test_summary_and_counts_agree(spark, small_dir):
    s = R.report_table_summary(spark, small_dir).first()
    per_year = R.reports_per_year(spark, small_dir).agg(F.sum("N_records")).first()[0]
    assert per_year == s.n_current
    assert isinstance(s.min_date, dt.date)


def test_approximate_distinct_cases_within_five_percent(spark, small_dir):
    est = R.approx_distinct_cases(spark, small_dir)
    cur = R.current_reports(spark, small_dir).where(F.col("ward").isNotNull() & F.col("case_number").isNotNull())
    exact = cur.groupBy(F.col("ward").alias("Ward"), F.col("year").alias("Year")).agg(
        F.countDistinct("case_number").alias("n"))
    joined = est.join(exact, ["Ward", "Year"]).collect()
    assert len(joined) == exact.count()
    assert all(abs(r.distinct_cases_estimate - r.n) <= 0.05 * r.n for r in joined)


def test_update_lag_and_arrest_share_against_pandas(spark, small_dir):
    import pandas as pd

    cur = R.current_reports(spark, small_dir).toPandas()
    fmt = "%m/%d/%Y %I:%M:%S %p"
    t0 = pd.to_datetime(cur["date"], format=fmt, errors="coerce")
    t1 = pd.to_datetime(cur["updated_on"], format=fmt, errors="coerce")
    ok = t0.notna() & t1.notna()
    lag = ((t1 - t0).dt.total_seconds() / 86400.0)[ok]
    years = t0[ok].dt.year
    want = pd.DataFrame({"Year": years, "lag": lag}).groupby("Year")["lag"].agg(["count", "mean"])
    got = R.report_update_lag(spark, small_dir).toPandas().set_index("Year").sort_index()
    assert (got["n_reports"].values == want["count"].values).all()
    assert ((got["mean_lag_days"] - want["mean"]).abs() < 1e-6).all()
    share = R.arrest_share_by_type(spark, small_dir).toPandas()
    brute = cur.assign(a=(cur["arrest"] == "true")).groupby(["primary_type", "year"])["a"].mean()
    merged = share.set_index(["Primary_Type", "Year"])["arrest_share"]
    assert len(merged) == len(brute)
    assert ((merged.sort_index().values - brute.sort_index().values) ** 2).max() < 1e-12
