"""Spark side of forecasting: long series in, per-series fits through ``applyInPandas``."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.forecasting import methods as FM

# Ship the per-series functions by value, so executors need not have this
# package installed to run them.
try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(FM)
except (ImportError, AttributeError, ValueError):
    pass


def _key_schema(df: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)


def holdout_table(series: DataFrame, keys: list[str], methods: list[str] | None = None,
                  holdout_days: int = 56) -> DataFrame:
    """Per series and method: negative MSE on the trailing holdout, and whether it is selected.

    ``series`` holds (keys..., Date, y, split); only train rows are read.
    """
    methods = methods or FM.METHODS
    train = series.where(F.col("split") == "train").select(*keys, "Date", F.col("y").cast("double"))

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        scores = {m: FM.holdout_score(m, pdf["Date"], pdf["y"], holdout_days) for m in methods}
        best = FM.choose(scores)
        out = pd.DataFrame({"method": methods, "holdout_neg_mse": [scores[m] for m in methods],
                            "selected": [m == best for m in methods]})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[keys + ["method", "holdout_neg_mse", "selected"]]

    schema = f"{_key_schema(train, keys)}, method string, holdout_neg_mse double, selected boolean"
    return train.groupBy(*keys).applyInPandas(score, schema)


def forecast(series: DataFrame, keys: list[str], method_of: DataFrame | str) -> DataFrame:
    """Forecast every test date of each series with its method, fit on its train rows.

    ``method_of`` is one method name for all series or a DataFrame (keys...,
    method). Test values are replaced by NULL before grouping, so they can
    never influence a prediction.
    """
    rows = series.select(*keys, "Date", F.when(F.col("split") == "train", F.col("y").cast("double"))
                         .alias("y"), "split")
    if isinstance(method_of, str):
        rows = rows.withColumn("method", F.lit(method_of))
    else:
        rows = rows.join(F.broadcast(method_of.select(*keys, "method")), keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        tr = pdf[pdf["split"] == "train"]
        te = pdf[pdf["split"] == "test"].sort_values("Date")
        pred = FM.fit_predict(pdf["method"].iloc[0], tr["Date"], tr["y"], te["Date"])
        out = pd.DataFrame({"Date": te["Date"].values, "prediction": pred})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        out["method"] = pdf["method"].iloc[0]
        return out[keys + ["Date", "method", "prediction"]]

    schema = f"{_key_schema(series, keys)}, Date date, method string, prediction double"
    return rows.groupBy(*keys).applyInPandas(run, schema)
