from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from panelcast.models import regression as R
from panelcast.models.registry import ModelRegistry
from panelcast.plans import outlook
from panelcast.sources import storage
from panelcast.sources.database import Publication, open_database


def test_parallel_registrations_are_all_kept(spark, tmp_path):
    registries = [ModelRegistry(spark, f"{tmp_path}/models") for _ in range(10)]
    with ThreadPoolExecutor(10) as pool:
        made = list(pool.map(lambda r: r.register([{"model_handle": r.new_handle(), "task": "regression"}]), registries))
    rows = registries[0].rows()
    assert sorted(r["model_id"] for r in rows) == list(range(1, 11))
    assert {m[0]["model_handle"] for m in made} == {r["model_handle"] for r in rows}


def test_deleting_a_model_changes_the_shared_catalog_and_removes_its_files(spark, tmp_path):
    ours, theirs = (ModelRegistry(spark, f"{tmp_path}/models") for _ in range(2))
    rows = spark.range(50).select(F.col("id").cast("double").alias("N_current"), F.col("id").alias("y"))
    model = R.fit(rows, "linear_regression", "y", features=["N_current"])
    ids = []
    for name in ("one", "two"):
        ours.save_artifact(model, name)
        ids.append(ours.register([{"model_handle": name, "artifact": name}])[0]["model_id"])
    ours.delete_model(ids[0])
    assert [r["model_handle"] for r in theirs.rows()] == ["two"]
    assert not ours.has_artifact("one") and theirs.load_handle("two").transform(rows).count() == 50
    with pytest.raises(KeyError):
        theirs.load_handle("one")


def test_only_one_job_creates_a_file(spark, tmp_path):
    assert storage.create_new(spark, f"{tmp_path}/x.json", "first")
    assert not storage.create_new(spark, f"{tmp_path}/x.json", "second")
    assert storage.read_text(spark, f"{tmp_path}/x.json") == "first"
    assert storage.list_names(spark, str(tmp_path)) == ["x.json"]


def test_published_tables_switch_together_and_survive_a_stopped_run(spark, tmp_path):
    root = f"{tmp_path}/db"
    first = Publication(spark, "made_up", root)
    first.add("a", spark.range(3))
    first.add("b", spark.range(4))
    assert first.finish() == ["a", "b"]
    stopped = Publication(spark, "made_up", root)
    stopped.add("a", spark.range(100))
    assert open_database(spark, "made_up", root) == ["a", "b"] and spark.table("made_up.a").count() == 3
    second = Publication(spark, "made_up", root)
    second.add("a", spark.range(5))
    second.add("b", spark.range(6).withColumn("more", F.lit(1)))
    second.finish()
    assert spark.table("made_up.a").count() == 5 and spark.table("made_up.b").columns == ["id", "more"]
    assert open_database(spark.newSession(), "other_name", root) == ["a", "b"]
    assert spark.table("other_name.a").count() == 5


def test_the_report_tables_are_found_by_name(spark, small_dir):
    got = {r.table_name: r.n_rows for r in outlook.publish_report_tables(spark, small_dir).collect()}
    assert set(got) == {"crimes", "crimes_filtered", "weekly_crimes", "train", "test", "valid", "forecast_train", "forecast_test"}
    assert got["train"] + got["test"] + got["valid"] == got["weekly_crimes"] > 0
    assert spark.table("incident_reports.crimes").count() == got["crimes"]
