import datetime as dt

from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_fields, label, parse_report_time, yearweek
from panelcast.functions.random import seeded_uniform


def test_yearweek_sunday_weeks(spark):
    days = ["2000-01-01", "2016-01-01", "2016-01-03", "2017-12-31", "2018-01-06", "2018-01-07"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(
        yearweek(F.to_date("d")).alias("yw"))
    assert [r.yw for r in df.collect()] == [199952, 201552, 201601, 201753, 201753, 201801]


def test_yearweek_matches_strftime_u_over_many_years(spark):
    df = spark.sql("SELECT explode(sequence(DATE'1999-12-20', DATE'2031-01-10')) AS d").select(
        "d", yearweek("d").alias("yw"))
    for r in df.collect():
        d = r.d
        s = d - dt.timedelta(days=(d.weekday() + 1) % 7)
        expected = s.year * 100 + int(s.strftime("%U"))
        assert r.yw == expected, d


def test_twelve_hour_parse_and_bad_text(spark):
    rows = ["01/02/2016 12:05:00 AM", "01/02/2016 12:05:00 PM", "junk", "02/30/2016 01:00:00 AM",
            "03/13/2016 02:30:00 AM", "", None]
    df = spark.createDataFrame([(r,) for r in rows], "s string").select(parse_report_time("s").alias("t"))
    got = [r.t for r in df.collect()]
    assert got[0] == dt.datetime(2016, 1, 2, 0, 5)
    assert got[1] == dt.datetime(2016, 1, 2, 12, 5)
    assert got[2] is None and got[3] is None and got[5] is None and got[6] is None
    # A wall time inside a daylight-saving gap is kept as written.
    assert got[4] == dt.datetime(2016, 3, 13, 2, 30)


def test_daylight_gap_kept_in_a_zoned_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([("03/13/2016 02:30:00 AM",)], "s string")
        assert df.select(parse_report_time("s")).first()[0] == dt.datetime(2016, 3, 13, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_fields_of_sample_date(spark):
    df = spark.createDataFrame([(dt.datetime(2003, 11, 2, 10, 0),)], "t timestamp_ntz")
    f = calendar_fields("t")
    r = df.select(*[v.alias(k) for k, v in f.items()]).first()
    assert (r.Week, r.Dayofweek, r.Weekday) == ("44", 1, 6)


def test_labels_pad_and_keep_long_numbers(spark):
    df = spark.createDataFrame([(7,), (123,)], "n int").select(label("n", 2).alias("l"))
    assert [r.l for r in df.collect()] == ["07", "123"]


def test_seeded_uniform_is_stable_and_partition_free(spark):
    one = spark.range(1).select(seeded_uniform(17, "split", F.lit(42)).alias("u")).first().u
    assert abs(one - 0.2377619498874992) < 1e-15
    df = spark.range(1000).select("id", seeded_uniform(17, "split", "id").alias("u"))
    a = {r.id: r.u for r in df.collect()}
    b = {r.id: r.u for r in df.repartition(7).collect()}
    assert a == b
    assert all(0 <= v < 1 for v in a.values())
