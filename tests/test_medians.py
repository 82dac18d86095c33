import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelcast.operators.medians import exact_medians
from panelcast.plans import panel as P
from panelcast.plans.common import cleaned_reports


def test_medians_agree_with_pandas(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"g": np.where(rng.random(5001) < 0.7, 0, rng.integers(1, 40, 5001)),
                         "v": np.round(rng.normal(size=5001), 2)})
    rows = pd.concat([rows, pd.DataFrame({"g": [90, 91, 91], "v": [1.5, 2.0, 5.0]})])
    df = spark.createDataFrame(rows).repartition(7).union(spark.sql("SELECT 90L, CAST(NULL AS double)"))
    got = exact_medians(df, "v", "m", ["g"]).toPandas().set_index("g")["m"].sort_index()
    assert np.allclose(got, rows.groupby("g")["v"].median()) and len(got) == rows["g"].nunique()
    assert np.isclose(exact_medians(df, "v", "m").first().m, rows["v"].median())
    assert exact_medians(df.limit(0), "v", "m", ["g"]).count() == 0


def test_positions_are_centred_and_labelled_by_ward(spark, small_dir):
    ok = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    raw = cleaned_reports(spark, small_dir).where(ok).select(
        "ID", "Ward", F.col("Latitude").cast("double"), F.col("Longitude").cast("double")).toPandas().set_index("ID")
    got = P.centered_coordinates(spark, small_dir).toPandas().set_index("ID").loc[raw.index]
    assert np.allclose(got["delta_Latitude"], raw["Latitude"] - raw["Latitude"].median())
    assert np.allclose(got["delta_Longitude"], raw["Longitude"] - raw["Longitude"].median())
    labels = P.ward_label_positions(spark, small_dir).toPandas().set_index("Ward").sort_index()
    assert np.allclose(labels["label_x"], got.groupby("Ward")["delta_Longitude"].median() / 2)
    assert np.allclose(labels["label_y"], got.groupby("Ward")["delta_Latitude"].median())


def test_stage_counts_agree(spark, small_dir):
    r = P.reconcile_stage_counts(spark, small_dir).first()
    assert r.n_filtered_reports == r.sum_n_current == cleaned_reports(spark, small_dir).count()
    assert r.n_grid_rows == P.ward_type_date_grid(spark, small_dir).count()
