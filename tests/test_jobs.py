"""Whole jobs against small independent versions of what they return."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.models import regression as R
from panelcast.models.registry import ModelRegistry
from panelcast.plans import common, models, panel, reports

KEY = ["Ward", "Primary_Type", "Date"]


@pytest.fixture(scope="module")
def linear(spark, small_dir):
    """The row of the linear training job, and its stored model."""
    row = models.train_regression_linear(spark, small_dir).first()
    return row, ModelRegistry.for_data(spark, small_dir)


def test_the_linear_job_stores_a_model_that_repeats_its_scores(spark, small_dir, linear):
    row, registry = linear
    scored = R.predict(registry.load_handle(row.model_handle), models.splits(spark, small_dir))
    error = F.col("N_next_noisy") - F.col("prediction")
    train = scored.where("split = 'train'").agg(F.count("*"), F.avg(error * error), F.var_pop("N_next_noisy")).first()
    assert row.algorithm == "linear_regression" and row.n_train_rows == train[0]
    assert row.train_neg_mse == pytest.approx(-train[1]) and row.train_neg_mse >= -train[2] - 1e-9
    valid = scored.where("split = 'valid'").select("N_next", "prediction").toPandas()
    total = ((valid["N_next"] - valid["N_next"].mean()) ** 2).sum()
    assert row.valid_r2 == pytest.approx(1 - ((valid["N_next"] - valid["prediction"]) ** 2).sum() / total)


def test_prediction_and_reload_jobs_use_the_selected_model(spark, small_dir, linear, monkeypatch):
    row, registry = linear
    artifact = registry.handle_row(row.model_handle)["artifact"]
    monkeypatch.setattr(models, "selected_model", lambda *_: (registry, {"artifact": artifact, "algorithm": row.algorithm}))
    got = models.predict_test_and_valid(spark, small_dir)
    rows = models.splits(spark, small_dir).where("split != 'train'")
    wanted = R.predict(registry.load_artifact(artifact), rows, "wanted").select(*KEY, "wanted")
    both = got.join(wanted, KEY)
    assert both.count() == got.count() == rows.count()
    assert both.where("abs(N_next_predict - wanted) > 1e-9").count() == 0
    assert spark.table("test_predict").count() + spark.table("valid_predict").count() == got.count()
    reloaded = models.model_save_and_reload(spark, small_dir)
    assert reloaded.count() == rows.where("split = 'valid'").count()
    assert reloaded.where("prediction_before != prediction_after").count() == 0


def test_requests_are_explained_by_their_own_models(spark, small_dir):
    explained = models.explain_requests(spark, small_dir).toPandas()
    predicted = models.predict_rows(spark, small_dir).where("prediction IS NOT NULL").toPandas().set_index("request_id")
    assert len(explained) == 6 * len(predicted) > 0 and not explained.duplicated(["request_id", "feature_"]).any()
    assert set(explained["feature_"]) == set(R.FEATURES)
    assert np.array_equal(explained["prediction"], predicted["prediction"].loc[explained["request_id"]])


def test_current_events_are_stored_once_and_read_by_year(spark, small_dir):
    events = common.current_events(spark, small_dir)
    assert set(events.inputFiles()) == set(common.current_events(spark, small_dir).inputFiles())
    current = common.with_event_time(common.current_reports_of(spark, small_dir).drop("year"))
    columns = ["id", "ward", "primary_type", "latitude", "longitude", "Timestamp", "Date"]
    assert current.count() == events.count() and current.select(columns).exceptAll(events.select(columns)).count() == 0
    plan = events.where("event_year = 2015")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_year" in plan


def test_tables_are_described_with_their_types(spark, small_dir):
    got = {(r.table_name, r.position): (r.column_name, r.data_type) for r in reports.describe_report_tables(spark, small_dir).collect()}
    assert got["incident_reports", 1] == ("id", "bigint") and got["incident_reports", 20] == ("latitude", "decimal(11,9)")
    assert got["scoring_requests", 1] == ("request_id", "bigint")


def test_top_blocks_and_series_slices_agree_with_pandas(spark, small_dir):
    counts = common.current_reports_of(spark, small_dir).select("block").toPandas()["block"].value_counts()
    wanted = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    got = [(r.block, r.report_count_estimate) for r in reports.approx_top_blocks(spark, small_dir).collect()]
    assert got == [(b, float(n)) for b, n in wanted]
    weekly = panel.weekly_panel(spark, small_dir).where("Ward = '28' AND Primary_Type = 'THEFT'").toPandas().sort_values("Date")
    part = panel.series_slice(spark, small_dir).toPandas().sort_values("position")
    assert part["position"].tolist() == list(range(1, len(weekly) + 1))
    assert part["Date"].tolist() == weekly["Date"].tolist() and part["N_current"].tolist() == weekly["N_current"].tolist()
