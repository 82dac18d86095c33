import pytest
from pyspark.sql import functions as F

from panelcast.models import explain as X
from panelcast.models import regression as R

KEY = ["Ward", "Primary_Type", "Date"]


@pytest.fixture(scope="module")
def planted(spark):
    """Counts that follow ward and current count; Week is noise, and Year has one value."""
    i = F.col("id")
    noise = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
    ward = i % 9
    return spark.range(6000).select(
        F.lpad(ward.cast("string"), 2, "0").alias("Ward"), F.concat(F.lit("T"), (i % 4).cast("string")).alias("Primary_Type"),
        F.date_add(F.lit("2010-01-03").cast("date"), (i * 7).cast("int")).alias("Date"), F.lit("2010").alias("Year"),
        F.lpad(noise(1, 40).cast("string"), 2, "0").alias("Week"), noise(2, 7).alias("N_change"),
        noise(3, 20).alias("N_current")).withColumn(
            "N_next_noisy", F.col("N_current") + 2.0 * F.col("Ward").cast("int") + F.col("N_change") / 2).cache()


def test_importance_is_the_drop_in_r2(planted):
    model = R.fit(planted, "linear_regression", features=["Ward", "N_current"])
    got = {r.feature_: r.score_ for r in X.permutation_importance(model, planted, "N_next_noisy", KEY).collect()}
    assert set(got) == set(R.FEATURES) and got["Week"] == got["N_change"] == 0

    def r2(rows):
        p = R.predict(model, rows).select("N_next_noisy", "prediction").toPandas()
        return 1 - ((p.N_next_noisy - p.prediction) ** 2).sum() / ((p.N_next_noisy - p.N_next_noisy.mean()) ** 2).sum()

    assert abs(got["Ward"] - r2(planted) + r2(X.permuted_feature(planted, "Ward", KEY, 17))) < 1e-9
    level = planted.withColumn("N_next_noisy", F.lit(3.0))
    assert all(r.score_ is None for r in X.permutation_importance(model, level, "N_next_noisy", KEY).collect())
