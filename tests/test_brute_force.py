"""Jobs checked against small, obviously-correct pandas / Python versions on the sf0.001 tables."""

import csv
import datetime as dt
import json

import numpy as np
import pandas as pd

from panelcast.plans import  ingest, models, panel, reports
from panelcast.sources.reports import CSV_NAMES, REPORT_COLUMNS

FMT = "%m/%d/%Y %I:%M:%S %p"


def _parse_time(s):
    try:
        return dt.datetime.strptime(s, FMT) if isinstance(s, str) else None
    except ValueError:
        return None


def _convert(text, typ):
    if text is None or text == "":
        return None
    if typ == "string":
        return text
    try:
        if typ.startswith("decimal"):
            return float(text)
        v = int(text)
        bits = {"smallint": 16, "int": 32, "bigint": 64}[typ]
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None
    except ValueError:
        return None


def _brute_lines(small_dir):
    lines = pd.read_parquet(f"{small_dir}/report_updates.parquet")
    lines = lines[lines.line_no > 1]
    out = []
    for r in lines.itertuples(index=False):
        fields = next(csv.reader([r.line]))
        vals = {name: _convert(fields[i] if i < len(fields) else None, typ)
                for i, ((_, _, typ), name) in enumerate(zip(REPORT_COLUMNS, CSV_NAMES))}
        bad = (len(fields) != 22 or vals["ID"] is None or _parse_time(vals["Date"]) is None
               or _parse_time(vals["Updated_On"]) is None
               or any(fields[i] not in ("",) and i < len(fields) and vals[name] is None
                      for i, ((_, _, typ), name) in enumerate(zip(REPORT_COLUMNS, CSV_NAMES))
                      if typ != "string" and i < len(fields)))
        out.append({"file_name": r.file_name, "line_no": r.line_no, "bad": bad, **vals})
    return pd.DataFrame(out)


def test_parse_report_lines_against_python_csv(spark, small_dir):
    got = ingest.parse_report_lines(spark, small_dir).toPandas()
    want = _brute_lines(small_dir)
    key = ["file_name", "line_no"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    for name in CSV_NAMES:
        g = got[name].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else
                          (float(v) if not isinstance(v, str) else v))
        w = want[name].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else
                           (float(v) if not isinstance(v, str) else v))
        assert (g.fillna("<null>").astype(str).values == w.fillna("<null>").astype(str).values).all(), name


def test_ingest_upsert_rule_against_pandas(spark, small_dir):
    export = pd.read_parquet(f"{small_dir}/incident_reports.parquet")
    ex = export.assign(t=export.updated_on.map(_parse_time), f="", n=0)
    lines = _brute_lines(small_dir)
    good = lines[~lines.bad].rename(columns={c: e for (e, _, _), c in zip(REPORT_COLUMNS, CSV_NAMES)})
    good = good.assign(t=good.updated_on.map(_parse_time), f=good.file_name, n=good.line_no)
    allv = pd.concat([ex[["id", "updated_on", "t", "f", "n"]], good[["id", "updated_on", "t", "f", "n"]]])
    allv = allv.assign(has=allv.t.notna(), tt=allv.t.fillna(pd.Timestamp.min))
    allv = allv.sort_values(["id", "has", "tt", "f", "n", "updated_on"],
                            ascending=[True, False, False, False, False, False])
    want = allv.drop_duplicates("id")[["id", "updated_on"]].set_index("id").sort_index()
    got = ingest.ingest_report_updates(spark, small_dir).select("id", "updated_on").toPandas()
    got = got.set_index("id").sort_index()
    assert len(got) == len(want)
    assert (got.updated_on.fillna("").values == want.updated_on.fillna("").values).all()


def test_assign_report_keys_against_pandas(spark, small_dir):
    cur = reports.current_reports(spark, small_dir).select("id", "date").toPandas()
    cur = cur.assign(t=cur.date.map(_parse_time))
    cur = cur.assign(has=cur.t.notna(), tt=cur.t.fillna(pd.Timestamp.max))
    want = cur.sort_values(["has", "tt", "id"], ascending=[False, True, True]).id.tolist()
    got = reports.assign_report_keys(spark, small_dir).toPandas().sort_values("key").id.tolist()
    assert got == want


def test_calendar_fields_against_python(spark, small_dir):
    got = reports.report_calendar_fields(spark, small_dir).toPandas()
    cur = reports.current_reports(spark, small_dir).select("id", "date").toPandas().set_index("id")
    for r in got.sample(300, random_state=1).itertuples(index=False):
        t = _parse_time(cur.loc[r.id, "date"])
        if t is None:
            assert pd.isna(r.Timestamp) and pd.isna(r.Yearweek)
            continue
        d = t.date()
        s = d - dt.timedelta(days=(d.weekday() + 1) % 7)
        yw = s.year * 100 + (s.timetuple().tm_yday - 1) // 7 + 1
        assert (r.Year, r.Month, r.Hour, r.Yearweek, r.Week) == (t.year, t.month, t.hour, yw, str(yw)[4:])
        assert (r.Dayofweek, r.Weekday) == ((d.weekday() + 1) % 7 + 1, d.weekday())


def test_json_records_round_trip(spark, small_dir):
    recs = panel.panel_rows_as_json(spark, small_dir).toPandas()
    pnl = panel.weekly_panel(spark, small_dir).toPandas()
    pnl = pnl[pnl.Date >= dt.date(2023, 1, 20)].set_index(["Ward", "Primary_Type", "Date"])
    assert len(recs) == len(pnl)
    for r in recs.head(200).itertuples(index=False):
        j = json.loads(r.record)
        row = pnl.loc[(r.Ward, r.Primary_Type, r.Date)]
        assert j["Date"] == r.Date.isoformat() and j["N_next"] == row.N_next and j["ID"] == row.ID
        assert (j["Year"], j["Week"], j["Ward"]) == (row.Year, row.Week, r.Ward)


def test_streamed_scoring_equals_batch_scoring(spark, small_dir):
    from panelcast.streaming import jobs as S

    batch = models.predict_rows(spark, small_dir)
    streamed = S.stream_score_requests(spark, small_dir).drop("received_at")
    assert batch.columns == ["request_id", "model_handle", "status", "prediction"]
    assert batch.count() == streamed.count() == batch.select("request_id").distinct().count()
    assert batch.exceptAll(streamed).count() == 0
    statuses = {r.status for r in batch.select("status").distinct().collect()}
    assert statuses <= {"ok", "incomplete", "unknown_model"} and "ok" in statuses
    assert batch.where("status = 'ok' AND prediction IS NULL").count() == 0
