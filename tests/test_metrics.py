import math

from pyspark.sql import functions as F

from panelcast.operators import metrics as M


def test_two_medians(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "e double")
    r = M.median_both(df, "e").first()
    assert (r.n_rows, r.median_disc, r.median_interp) == (4, 2.0, 2.5)


def test_calibration_single_row_bin(spark):
    df = spark.createDataFrame([(3, 2.0), (15, 11.0), (17, 19.0)], "y long, p double")
    bins = {r.N_next_bin: r for r in M.calibration_bins(df, "y", "p").collect()}
    assert bins[0.0].N_records == 1 and bins[0.0].N_next_sigma is None
    assert math.isclose(bins[10.0].N_next_mean, 16.0)
    bias = M.calibration_bias(M.calibration_bins(df, "y", "p")).collect()
    assert [b.N_next_bin for b in bias] == [10.0]


def test_regression_scores_and_smape_zero(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 3.0)], "y double, p double")
    r = M.regression_scores(df, "y", "p").first()
    assert math.isclose(r.neg_mean_squared_error, -1 / 3) and math.isclose(r.rmse ** 2, 1 / 3)
    assert r.r2 is not None and r.r2 < 1
    z = spark.range(1).select(M.smape_term(F.lit(0.0), F.lit(0.0))).first()[0]
    assert z == 0.0
