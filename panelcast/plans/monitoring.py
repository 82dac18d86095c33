"""Jobs that watch the weekly series, the model's inputs and the predictions it served."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.models.regression import FEATURES
from panelcast.plans.catalog import unpacked_requests
from panelcast.plans.models import predict_test_and_valid, score_requests
from panelcast.plans.panel import weekly_panel

SERIES = ["Ward", "Primary_Type"]


def ward_week_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a ward had far more reports of a type than in the eight weeks before."""
    return unusual_weeks(weekly_panel(spark, data_dir))


def unusual_weeks(panel: DataFrame, weeks: int = 8, threshold: float = 3.0) -> DataFrame:
    """Panel rows above the mean of the ``weeks`` rows before by more than ``threshold`` times its noise.

    Counts vary by about the square root of their mean; half a report is added so that series
    without any recent report have noise too. The first ``weeks`` rows of a series are never listed.
    """
    before = Window.partitionBy(*SERIES).orderBy("Date").rowsBetween(-weeks, -1)
    return (panel.withColumn("expected", F.avg("N_current").over(before)).withColumn("_n", F.count("N_current").over(before))
            .where(F.col("_n") == weeks)
            .withColumn("score", (F.col("N_current") - F.col("expected")) / F.sqrt(F.col("expected") + 0.5))
            .where(F.col("score") > threshold)
            .select(*SERIES, "Date", "N_current", "expected", "score"))


def scoring_request_drift(spark: SparkSession, data_dir: str, cutoff: str = "2023-01-20") -> DataFrame:
    """How far the feature values of each model's requests are from those of the panel before ``cutoff``."""
    requests = unpacked_requests(spark, data_dir).where("complete")
    return value_drift(requests, weekly_panel(spark, data_dir).where(F.col("Date") < F.lit(cutoff).cast("date")), "model_handle", FEATURES)


def value_drift(asked: DataFrame, reference: DataFrame, group: str, features: list[str]) -> DataFrame:
    """Per group and feature: the share of values unknown to ``reference``, and half the summed difference of all shares.

    Both are 1 without reference rows. Shares are compared as whole numbers, so equal ones differ by exactly 0.
    """
    def values(rows, *keep):
        pairs = F.array(*[F.struct(F.lit(f).alias("feature_"), F.col(f).cast("string").alias("value")) for f in features])
        return rows.select(*keep, F.inline(pairs)).groupBy(*keep, "feature_", "value").agg(F.count("*").cast("decimal(18,0)").alias("n"))

    known = values(reference).withColumnRenamed("n", "known")
    total = reference.agg(F.count("*").cast("decimal(18,0)").alias("n_known"))
    whole = Window.partitionBy(group, "feature_")
    shares = (values(asked, group).withColumn("n_requests", F.sum("n").over(whole).cast("decimal(18,0)"))
              .join(known, ["feature_", "value"], "left").join(F.broadcast(total))
              .withColumn("known", F.coalesce("known", F.lit(0).cast("decimal(18,0)"))))
    apart = F.abs(F.col("n") * F.col("n_known") - F.col("known") * F.col("n_requests"))
    sums = shares.groupBy(group, "feature_", "n_requests", "n_known").agg(
        F.sum(F.when(F.col("known") == 0, F.col("n")).otherwise(0)).alias("unseen"),
        F.sum(apart).alias("apart"), F.sum("known").alias("met"))
    # Values that only the reference has differ by their whole share.
    missed = F.col("n_requests") * (F.col("n_known") - F.col("met"))
    distance = (F.col("apart") + missed).cast("double") / (2 * F.col("n_requests") * F.col("n_known")).cast("double")
    return sums.select(
        group, "feature_", F.col("n_requests").cast("bigint").alias("n_requests"),
        (F.col("unseen").cast("double") / F.col("n_requests").cast("double")).alias("unseen_share"),
        F.when(F.col("n_known") == 0, 1.0).otherwise(distance).alias("distance"))


def served_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model's served predictions were from the count of the following week."""
    requests = unpacked_requests(spark, data_dir)
    served = score_requests(spark, data_dir, requests).where("status = 'ok'").select("request_id", "model_handle", "prediction")
    asked = requests.select("request_id", "Date", *SERIES, "N_current")
    return served_errors(served.join(asked, "request_id"), weekly_panel(spark, data_dir))


def served_errors(served: DataFrame, panel: DataFrame) -> DataFrame:
    """Errors per model against N_next of the panel row of the same series and Sunday-based week, if there is one."""
    sunday = F.date_sub("Date", F.dayofweek("Date") - 1)
    outcomes = panel.select(*SERIES, sunday.alias("week"), F.col("N_next").alias("outcome"))
    matched = served.withColumn("week", sunday).join(outcomes, [*SERIES, "week"], "left")
    error = F.col("prediction") - F.col("outcome")
    return matched.groupBy("model_handle").agg(
        F.count("*").alias("n_scored"), F.count("outcome").alias("n_matched"),
        (-F.avg(F.abs(error))).alias("neg_mae"), F.avg(error).alias("bias"),
        (-F.avg(F.abs(F.col("N_current") - F.col("outcome")))).alias("persistence_neg_mae"))


def prediction_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test and validation prediction with a range that holds nine in ten of its type's test outcomes."""
    return outcome_ranges(predict_test_and_valid(spark, data_dir))


def outcome_ranges(predicted: DataFrame, percent: int = 90) -> DataFrame:
    """Ranges around N_next_predict, as wide as ``percent`` of the type's test rows need.

    Widths grow with the square root of the prediction, as the noise of counts does. A type
    without test rows gets null bounds.
    """
    noise = F.sqrt(F.greatest(F.col("N_next_predict"), F.lit(0.0)) + 0.5)
    of_type = Window.partitionBy("Primary_Type")
    needed = (predicted.where("split = 'test'")
              .select("Primary_Type", (F.abs(F.col("N_next") - F.col("N_next_predict")) / noise).alias("width"))
              .withColumn("rank", F.row_number().over(of_type.orderBy("width"))).withColumn("n", F.count("*").over(of_type))
              .where(F.col("rank") * 100 >= F.col("n") * percent)
              .groupBy("Primary_Type").agg(F.min("width").alias("width")))
    reach = F.col("width") * noise
    return predicted.join(needed, "Primary_Type", "left").select(
        *SERIES, "Date", "split", "N_next", "N_next_predict",
        (F.col("N_next_predict") - reach).alias("lower"), (F.col("N_next_predict") + reach).alias("upper"))


def series_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly series cut where its level changed for good."""
    return level_segments(weekly_panel(spark, data_dir))


def level_segments(panel: DataFrame, shortest: int = 26, price: float = 3.0) -> DataFrame:
    """Segments of at least ``shortest`` weeks with the least squared deviation, each costing ``price`` * ln(weeks).

    One series is one group, bounded by the number of weeks.
    """
    def segments(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("Date", ignore_index=True)
        counts = series["N_current"].to_numpy(dtype=float)
        starts = best_cuts(2 * np.sqrt(counts + 0.375), shortest, price * np.log(len(counts)))
        ends = [*starts[1:], len(counts)]
        return pd.DataFrame({
            "Ward": series["Ward"][0], "Primary_Type": series["Primary_Type"][0],
            "first_date": series["Date"].iloc[starts].to_numpy(), "last_date": series["Date"].iloc[[e - 1 for e in ends]].to_numpy(),
            "n_weeks": [e - s for s, e in zip(starts, ends)], "mean_count": [counts[s:e].mean() for s, e in zip(starts, ends)]})

    return panel.select(*SERIES, "Date", "N_current").groupBy(*SERIES).applyInPandas(
        segments, "Ward string, Primary_Type string, first_date date, last_date date, n_weeks bigint, mean_count double")


def best_cuts(values: np.ndarray, shortest: int, price: float) -> list[int]:
    """First positions of the segments with the least total cost; of equal ones the fewest, then the earliest cuts."""
    n = len(values)
    if n < 2 * shortest:
        return [0]
    values = values - values.mean()  # keeps the running sums small
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values ** 2))
    cost = np.full(n + 1, np.inf)  # of the rows from each position on
    parts, following = np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        total = sums[ends] - sums[start]
        costs = squares[ends] - squares[start] - total ** 2 / (ends - start) + price + cost[ends]
        equal = ends[costs <= costs.min() + 1e-9]
        end = equal[np.argmin(parts[equal])]
        cost[start], parts[start], following[start] = costs[end - start - shortest], parts[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts
