"""A vector autoregression: all series predicted together from their own past and calendar labels.

Each day's values depend linearly on all series one and seven days before and on
an effect per value of every label (such as year, week and weekday). A label value
that training didn't see has no effect. Days are calendar days, so gaps don't shift
the lags; values missing in between are interpolated where a lag needs them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

LAGS = (1, 7)
#: Label effects shrink as if each value had been seen this many more times without effect.
SHRINK = 3.0
#: The slowest echo of past values fades by at least 2 % a day, so long forecasts stay bounded.
LONGEST_ECHO = 0.98


def _effects(days: pd.DataFrame, values: dict[str, list[str]]) -> np.ndarray:
    return np.column_stack([np.ones(len(days)), *((days[c] == v).to_numpy(float) for c in values for v in values[c])])


def _solved(design: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    rows = np.vstack([design, np.diag(np.sqrt(penalty))])
    return np.linalg.lstsq(rows, np.vstack([y, np.zeros((len(penalty), y.shape[1]))]), rcond=None)[0]


def fit(days: pd.DataFrame, series: list[str], labels: list[str]) -> dict:
    """The fitted model as plain lists, for one row per calendar day in date order; empty with under 8 known days."""
    known = days[series].notna().all(axis=1)
    days = days[known.cummax() & known[::-1].cummax()[::-1]].reset_index(drop=True)
    y, past = days[series].to_numpy(float), days[series].astype(float).interpolate().to_numpy()
    at = np.flatnonzero(~np.isnan(y).any(axis=1))
    at = at[at >= max(LAGS)]
    if len(at) < 8:
        return {}
    values = {c: sorted(days[c].dropna().unique()) for c in labels}
    calendar = _effects(days, values)[at]
    lagged = np.hstack([past[at - lag] for lag in LAGS])
    shrink = np.r_[1e-9, np.full(calendar.shape[1] - 1, SHRINK)]
    found = _solved(np.hstack([calendar, lagged]), y[at], np.r_[shrink, np.full(lagged.shape[1], 1e-3)])
    echo, k = found[calendar.shape[1]:].reshape(len(LAGS), len(series), len(series)), len(series)
    step = np.eye(k * max(LAGS), k=-k)
    for lag, part in zip(LAGS, echo):
        step[:k, (lag - 1) * k:lag * k] = part.T
    longest = np.abs(np.linalg.eigvals(step)).max()
    effects = found[:calendar.shape[1]]
    if longest > LONGEST_ECHO:
        echo = np.stack([part * (LONGEST_ECHO / longest) ** lag for lag, part in zip(LAGS, echo)])
        effects = _solved(calendar, y[at] - lagged @ echo.reshape(-1, k), shrink)
    return {"values": values, "effects": effects.tolist(), "echo": echo.tolist(), "past": past[-max(LAGS):].tolist(),
            "day": str(pd.Timestamp(days["Date"].iloc[-1]).date())}


def predict(fitted: dict, days: pd.DataFrame) -> np.ndarray:
    """One column per series for ``days``, calendar days with their labels that follow the last fitted one."""
    if not fitted:
        return np.full((len(days), 1), np.nan)
    after = (pd.to_datetime(days["Date"]) - pd.Timestamp(fitted["day"])).dt.days.to_numpy()
    known = _effects(days, fitted["values"]) @ np.array(fitted["effects"])
    base, echo, past = np.array(fitted["effects"])[0], np.array(fitted["echo"]), [*map(np.array, fitted["past"])]
    of_day = dict(zip(after.tolist(), known))
    for day in range(1, int(after.max(initial=0)) + 1):
        past.append(of_day.get(day, base) + sum(past[-lag] @ part for lag, part in zip(LAGS, echo)))
    start = len(fitted["past"]) - 1
    return np.array([past[start + day] for day in after.tolist()]).reshape(len(days), -1)
