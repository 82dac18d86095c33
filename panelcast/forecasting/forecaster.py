"""Forecasters of several daily series: chosen by holdout, stored fitted, loaded and applied without the training rows.

``days`` has one row per calendar day: ``Date``, text labels, and a number per
series, null on days without data. Its size is bounded by the calendar. Candidates
are the methods for single series and an autoregression over all of them together.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.forecasting import autoregression as A
from panelcast.forecasting import methods as M

LABELS = ["Year", "Week", "Weekday"]
CANDIDATES = ["autoregression", *M.METHODS]


def _fitted(method: str, days: pd.DataFrame, series: list[str], name: str) -> dict:
    if method == "autoregression":
        return A.fit(days, series, LABELS) | {"column": series.index(name)}
    known = days[days[name].notna()]
    return M.fit(method, known["Date"], known[name])


def _predicted(method: str, fitted: dict, days: pd.DataFrame) -> np.ndarray:
    if method != "autoregression":
        return M.predict(method, fitted, days["Date"])
    if "echo" not in fitted:
        return np.full(len(days), np.nan)
    return A.predict(fitted, days)[:, fitted["column"]]


def score(days: pd.DataFrame, series: list[str], start, end=None) -> pd.DataFrame:
    """Each candidate fitted on the days before ``start`` and scored on those known from then until before ``end``.

    ``neg_mse`` is null if any prediction is missing or there is nothing to compare.
    """
    dates = pd.to_datetime(days["Date"])
    before, after = days[dates < start], days[(dates >= start) & (dates < (end or pd.Timestamp.max))]
    rows = []
    for name in series:
        actual = after[name].to_numpy(float)
        known = ~np.isnan(actual)
        for method in CANDIDATES:
            found = _predicted(method, _fitted(method, before, series, name), after)
            error = float(-np.mean((actual - found)[known] ** 2)) if known.any() else np.nan
            rows.append((name, method, int(before[name].notna().sum()), int(known.sum()), error))
    return pd.DataFrame(rows, columns=["series", "method", "n_train", "n_test", "neg_mse"])


def train(days: DataFrame, series: list[str], holdout_days: int = 56) -> DataFrame:
    """Every candidate's ``holdout_neg_mse`` per series; the ``selected`` one comes ``fitted`` on all days, as JSON.

    The holdout is the last ``holdout_days`` days. The highest score is selected,
    ties by name; without scores it is the mean. No days give no rows.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("Date", ignore_index=True)
        cut = pd.to_datetime(rows["Date"]).max() - pd.Timedelta(days=holdout_days - 1)
        out = score(rows, series, cut).rename(columns={"neg_mse": "holdout_neg_mse"})
        best = {name: M.choose(dict(zip(part["method"], part["holdout_neg_mse"]))) for name, part in out.groupby("series")}
        out["selected"] = out["method"] == out["series"].map(best)
        out["fitted"] = [json.dumps(_fitted(m, rows, series, s)) if chosen else None
                         for s, m, chosen in zip(out["series"], out["method"], out["selected"])]
        return out[["series", "method", "holdout_neg_mse", "selected", "fitted"]]

    return days.select("Date", *LABELS, *series).groupBy().applyInPandas(
        run, "series string, method string, holdout_neg_mse double, selected boolean, fitted string")


def forecast(models: DataFrame, days: DataFrame) -> DataFrame:
    """``prediction`` of each selected model for every one of ``days`` (``Date`` and labels) after its training days."""
    day = F.struct("Date", *LABELS)
    listed = days.agg(F.sort_array(F.collect_list(day)).alias("days"))

    def run(batches):
        for batch in batches:
            for name, method, fitted, rows in batch.itertuples(index=False):
                rows = pd.DataFrame([r if isinstance(r, dict) else r.asDict() for r in rows], columns=["Date", *LABELS])
                yield pd.DataFrame({"series": name, "Date": rows["Date"],
                                    "prediction": _predicted(method, json.loads(fitted), rows)})

    chosen = models.where("selected").select("series", "method", "fitted")
    return chosen.crossJoin(listed).mapInPandas(run, "series string, Date date, prediction double")


def backtest(days: DataFrame, series: list[str], origins: list[str], months: int = 3) -> DataFrame:
    """Every candidate's score over the ``months`` after each origin, fitted on the days before it only."""
    starts = F.explode(F.array(*[F.lit(o).cast("date") for o in origins]))
    rows = days.select("Date", *LABELS, *series).withColumn("origin", starts)
    end = F.add_months("origin", months)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("Date", ignore_index=True)
        out = score(group, series, pd.Timestamp(group["origin"].iloc[0]))
        return out[(out["n_train"] > 0) & (out["n_test"] > 0)].assign(origin=group["origin"].iloc[0])

    return rows.where(F.col("Date") < end).groupBy("origin").applyInPandas(
        run, "series string, method string, origin date, n_train bigint, n_test bigint, neg_mse double")
