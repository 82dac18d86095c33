import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.forecasting import autoregression as A
from panelcast.forecasting import forecaster as FC

SERIES = ["a", "b"]


def made_up_days(n=500, seed=1):
    """Two series, the second of which follows the first by a day; a few days are missing."""
    random = np.random.default_rng(seed)
    dates = pd.date_range("2016-01-01", periods=n)
    a = np.zeros(n)
    for t in range(1, n):
        a[t] = 0.8 * a[t - 1] + random.normal()
    days = pd.DataFrame({"Date": dates.date, "Year": dates.year.astype(str), "Week": dates.strftime("%U"),
                         "Weekday": dates.weekday.astype(str), "a": a + 20, "b": np.r_[0, a[:-1]] * 2 + dates.weekday})
    days.loc[random.choice(n, 15, replace=False), SERIES] = np.nan
    return days


def test_autoregression_learns_what_one_series_tells_about_the_next_day_of_another():
    days = made_up_days()
    error = []
    for end in range(400, 490):
        if not days.loc[end - 2:end, SERIES].isna().any(axis=None):
            fitted = A.fit(days[:end], SERIES, FC.LABELS)
            error.append(A.predict(fitted, days[end:end + 1])[0, 1] - days["b"][end])
    assert len(error) > 50 and np.std(error) < 0.4 * days["b"].std()


def test_unseen_labels_have_no_effect_and_long_forecasts_stay_bounded():
    days = made_up_days()
    fitted = A.fit(days, SERIES, FC.LABELS)
    dates = pd.date_range("2017-05-15", periods=2000)
    later = pd.DataFrame({"Date": dates, "Year": "2031", "Week": dates.strftime("%U"), "Weekday": dates.weekday.astype(str)})
    found = A.predict(fitted, later)
    assert np.array_equal(found, A.predict(fitted, later.assign(Year="never")))
    assert np.abs(found - days[SERIES].mean().to_numpy()).max() < 6 * days[SERIES].std().max()
    growing = days.assign(a=1.02 ** np.arange(len(days)), b=1.0)
    assert np.isfinite(A.predict(A.fit(growing, SERIES, FC.LABELS), later)).all()
    assert A.fit(days[:5], SERIES, FC.LABELS) == {}


def test_backtests_see_nothing_after_the_origin(spark):
    days = made_up_days()
    table = spark.createDataFrame(days, "Date date, Year string, Week string, Weekday string, a double, b double")
    table = table.select("Date", *FC.LABELS, *[F.nanvl(c, F.lit(None)).alias(c) for c in SERIES])
    before = FC.backtest(table, SERIES, ["2015-01-01", "2016-07-01", "2017-01-01"]).toPandas()
    assert len(before) == 2 * 2 * len(FC.CANDIDATES)
    mean = before[(before["method"] == "mean") & (before["series"] == "a") & (before["origin"].astype(str) == "2016-07-01")]
    dates = pd.to_datetime(days["Date"])
    past, quarter = days["a"][dates < "2016-07-01"], days["a"][(dates >= "2016-07-01") & (dates < "2016-10-01")]
    assert mean["neg_mse"].item() == pytest.approx(-((quarter - past.mean()) ** 2).mean())
    assert (mean["n_train"].item(), mean["n_test"].item()) == (past.notna().sum(), quarter.notna().sum())
