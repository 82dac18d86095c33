"""Regression and forecast error metrics as single-pass aggregates.

Every metric is a set of sums, so one ``agg`` (optionally grouped) computes
them with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_scores(df: DataFrame, y: str, p: str, by: list[str] | None = None) -> DataFrame:
    """n_rows, r2 (1 - SSE/SST, NULL for constant y), negated MAE and MSE, and RMSE."""
    yc, pc = F.col(y).cast("double"), F.col(p).cast("double")
    err = yc - pc
    grouped = df.groupBy(*(by or []))
    agg = grouped.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(err * err).alias("_sse"),
                      F.sum(F.abs(err)).alias("_sae"), F.sum(yc).alias("_sy"),
                      F.sum(yc * yc).alias("_syy"), F.var_pop(yc).alias("_vy"))
    n = F.col("n_rows")
    sst = F.col("_vy") * n
    mse = F.col("_sse") / n
    return agg.select(
        *(by or []), F.col("n_rows").cast("long"),
        F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"),
        (-F.col("_sae") / n).alias("neg_mean_absolute_error"),
        (-mse).alias("neg_mean_squared_error"), F.sqrt(mse).alias("rmse"))


def fractional_error(y: str | Column, p: str | Column) -> Column:
    """|y - p| / |y + 0.5|."""
    yc = (F.col(y) if isinstance(y, str) else y).cast("double")
    pc = (F.col(p) if isinstance(p, str) else p).cast("double")
    return F.abs(yc - pc) / F.abs(yc + F.lit(0.5))


def median_both(df: DataFrame, value: str) -> DataFrame:
    """n_rows, the lower-middle median and the interpolated median."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                  F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}`)").cast("double").alias("median_disc"),
                  F.median(value).cast("double").alias("median_interp"))


def calibration_bins(df: DataFrame, y: str, p: str, width: float = 10.0) -> DataFrame:
    """Per bin of ``floor(y / width)``: count, means and standard errors of y and p."""
    b = F.floor(F.col(y) / F.lit(width))
    n = F.col("N_records")
    agg = df.groupBy(b.alias("_bin")).agg(
        F.count(F.lit(1)).alias("N_records"), F.avg(F.col(y).cast("double")).alias("N_next_mean"),
        F.stddev_samp(F.col(y).cast("double")).alias("_sy"),
        F.avg(F.col(p).cast("double")).alias("N_next_predict_mean"),
        F.stddev_samp(F.col(p).cast("double")).alias("_sp"))
    return agg.select(
        (F.col("_bin") * F.lit(width)).cast("double").alias("N_next_bin"),
        F.col("N_records").cast("long"), "N_next_mean",
        F.when(n > 1, F.col("_sy") / F.sqrt(n)).alias("N_next_sigma"),
        "N_next_predict_mean",
        F.when(n > 1, F.col("_sp") / F.sqrt(n)).alias("N_next_predict_sigma"))


def calibration_bias(bins: DataFrame) -> DataFrame:
    """Bias of each bin holding more than one row, with the combined standard error."""
    return bins.where(F.col("N_records") > 1).select(
        "N_next_bin", (F.col("N_next_predict_mean") - F.col("N_next_mean")).alias("bias"),
        F.sqrt(F.pow("N_next_predict_sigma", 2) + F.pow("N_next_sigma", 2)).alias("bias_sigma"))


def smape_term(y: Column, p: Column) -> Column:
    """2|y - p| / (|y| + |p|), 0 when both are 0."""
    den = F.abs(y) + F.abs(p)
    return F.when(den == 0, F.lit(0.0)).otherwise(F.lit(2.0) * F.abs(y - p) / den)
