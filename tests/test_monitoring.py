import datetime as dt
import itertools
import math

import numpy as np

from panelcast.plans import monitoring as M

SUNDAY = dt.date(2020, 1, 5)


def _series(spark, counts, ward="01"):
    rows = [(ward, "THEFT", SUNDAY + dt.timedelta(weeks=i), n) for i, n in enumerate(counts)]
    return spark.createDataFrame(rows, "Ward string, Primary_Type string, Date date, N_current bigint")


def test_only_rises_above_the_weeks_before_are_unusual(spark):
    panel = _series(spark, [9] + [0] * 8 + [3, 2, 40, 0]).unionAll(_series(spark, [50] * 12, "02"))
    got = M.unusual_weeks(panel).orderBy("Date").collect()
    assert [(r.Ward, r.N_current, r.expected) for r in got] == [("01", 3, 0.0), ("01", 40, 0.625)]
    assert math.isclose(got[1].score, (40 - 0.625) / math.sqrt(1.125))


def test_drift_counts_unseen_values_and_differing_shares(spark):
    asked = spark.createDataFrame([("m", "a"), ("m", "a"), ("m", "z"), ("m", "b"), ("same", "a"), ("same", "b")], "handle string, f string")
    reference = spark.createDataFrame([("a",), ("b",)] * 3, "f string")
    got = {r.handle: r for r in M.value_drift(asked, reference, "handle", ["f"]).collect()}
    assert (got["m"].n_requests, got["m"].unseen_share, got["m"].distance) == (4, 0.25, 0.25)
    assert (got["same"].unseen_share, got["same"].distance) == (0.0, 0.0)
    none = M.value_drift(asked, reference.limit(0), "handle", ["f"]).collect()
    assert len(none) == 2 and all((r.unseen_share, r.distance) == (1.0, 1.0) for r in none)


def test_served_predictions_meet_the_outcome_of_their_week(spark):
    panel = spark.createDataFrame([("01", "THEFT", SUNDAY + dt.timedelta(days=1), 10)], "Ward string, Primary_Type string, Date date, N_next bigint")
    served = [("m", 12.0, SUNDAY, "01", 7), ("m", 9.0, SUNDAY + dt.timedelta(days=6), "01", 10), ("m", 1.0, SUNDAY + dt.timedelta(days=7), "01", 1),
              ("m", 1.0, None, "01", 1), ("other", 1.0, SUNDAY, "02", 1)]
    rows = spark.createDataFrame([(m, p, d, w, "THEFT", n) for m, p, d, w, n in served],
                                 "model_handle string, prediction double, Date date, Ward string, Primary_Type string, N_current bigint")
    got = {r.model_handle: tuple(r)[1:] for r in M.served_errors(rows, panel).collect()}
    assert got == {"m": (4, 2, -1.5, 0.5, -1.5), "other": (1, 0, None, None, None)}


def test_ranges_hold_nine_in_ten_test_outcomes(spark):
    rows = [("01", "THEFT", SUNDAY, "test", i, 0.5) for i in range(20)] + [("01", "THEFT", SUNDAY, "valid", 10**6, -3.0),
                                                                         ("01", "ARSON", SUNDAY, "valid", 1, 1.0)]
    predicted = spark.createDataFrame(rows, "Ward string, Primary_Type string, Date date, split string, N_next bigint, N_next_predict double")
    got = M.outcome_ranges(predicted).collect()
    tests = [r for r in got if r.split == "test"]
    assert sum(r.lower <= r.N_next <= r.upper for r in tests) == 18 and tests[0].upper == 17.0
    valid = {r.Primary_Type: r for r in got if r.split == "valid"}
    assert math.isclose(valid["THEFT"].upper, -3 + 16.5 * math.sqrt(0.5)) and valid["ARSON"].lower is None


def _cheapest(values, shortest, price):
    """The best of all possible cuts, by trying each."""
    n, best = len(values), None
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            parts = [values[a:b] for a, b in itertools.pairwise(edges)]
            if min(map(len, parts)) >= shortest:
                cost = sum(((p - p.mean()) ** 2).sum() + price for p in parts)
                best = min(best or (math.inf,), (round(cost, 9), k, edges[:-1]))
    return best[2]


def test_cuts_equal_the_best_of_all_possible_ones():
    random = np.random.default_rng(3)
    for n in (6, 11, 14):
        for price in (0.1, 1.0, 5.0):
            values = random.integers(0, 4, n).astype(float)
            assert M.best_cuts(values, 3, price) == _cheapest(values, 3, price)


def test_a_lasting_change_of_level_starts_a_segment(spark):
    panel = _series(spark, [1] * 40 + [30] * 30).unionAll(_series(spark, [4] * 60, "02")).unionAll(_series(spark, [0] * 25 + [90] * 26, "03"))
    got = M.level_segments(panel).orderBy("Ward", "first_date").collect()
    assert [(r.Ward, r.n_weeks, r.mean_count) for r in got[:3]] == [("01", 40, 1.0), ("01", 30, 30.0), ("02", 60, 4.0)]
    assert [(r.Ward, r.n_weeks) for r in got[3:]] == [("03", 51)] and got[1].first_date == SUNDAY + dt.timedelta(weeks=40)
