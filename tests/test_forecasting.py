import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelcast.forecasting import grouped as G


def _series(spark, days=400, cutoff=300, seed=3):
    rng = np.random.default_rng(seed)
    dates = pd.date_range("2016-01-04", periods=days, freq="D")
    wd = dates.weekday.values
    rows = []
    for key, level in (("a", 20.0), ("b", 5.0)):
        y = level + 0.01 * np.arange(days) + 2.0 * (wd == 5) + rng.normal(0, 0.1, days)
        for i, d in enumerate(dates):
            rows.append((key, d.date(), float(y[i]), "train" if i < cutoff else "test"))
    return spark.createDataFrame(rows, "series string, Date date, y double, split string")


def test_forecasts_ignore_test_actuals_and_other_series(spark):
    s = _series(spark)
    chosen = G.holdout_table(s, ["series"]).where("selected").select("series", "method")
    a = G.forecast(s, ["series"], chosen)
    changed = s.withColumn("y", F.when(F.col("split") == "test", F.lit(1e6)).otherwise(F.col("y")))
    b = G.forecast(changed, ["series"], chosen)
    assert a.exceptAll(b).count() == 0
    only_a = G.forecast(s.where("series = 'a'"), ["series"], chosen)
    assert only_a.exceptAll(a.where("series = 'a'")).count() == 0
    assert a.count() == 200
